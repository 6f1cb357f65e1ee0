-- Redirect targets of current redirect pages, resolved to wiki, namespace and IRI.
WITH canon AS (
  SELECT wiki, ns, arg_min(name, spread || ' ' || name) AS name FROM (
    SELECT c.wiki, c.ns, c.name, lpad(CAST((SELECT count(DISTINCT c2.wiki) FROM ns_names c2
      WHERE c2.is_canonical AND c2.ns = c.ns AND c2.name = c.name) AS VARCHAR), 6, '0') AS spread
    FROM ns_names c WHERE c.is_canonical
  ) GROUP BY wiki, ns
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1 AND redirect_title IS NOT NULL
), t0 AS (
  SELECT wiki, page_id, ns, title,
    trim(regexp_replace(split_part(url_decode(replace(replace(replace(replace(redirect_title, '&amp;', '&'), '&quot;', '"'), '&#39;', ''''), '+', '%2B')), '#', 1), '[ _]+', ' ', 'g')) AS t
  FROM cur
), t1 AS (
  SELECT *, CASE WHEN starts_with(t, ':') THEN trim(substr(t, 2)) ELSE t END AS u FROM t0
), w AS (
  SELECT t1.*, s.wiki AS code FROM t1
  LEFT JOIN wiki_sites s ON position(':' IN t1.u) > 0 AND lower(trim(split_part(t1.u, ':', 1))) = s.wiki AND s.wiki <> t1.wiki
), w2 AS (
  SELECT *, coalesce(code, wiki) AS target_wiki,
    CASE WHEN code IS NOT NULL THEN trim(substr(u, position(':' IN u) + 1)) ELSE u END AS v FROM w
), n AS (
  SELECT w2.*, a.ns AS hit_ns FROM w2
  LEFT JOIN (SELECT DISTINCT wiki, lower(name) AS k, ns FROM ns_names WHERE name <> '') a
    ON a.wiki = w2.target_wiki AND position(':' IN w2.v) > 0 AND a.k = lower(trim(split_part(w2.v, ':', 1)))
), r AS (
  SELECT *, coalesce(hit_ns, 0) AS target_ns,
    CASE WHEN hit_ns IS NOT NULL THEN trim(substr(v, position(':' IN v) + 1)) ELSE v END AS x FROM n
), f AS (
  SELECT *, upper(substr(x, 1, 1)) || substr(x, 2) AS target FROM r
)
SELECT f.wiki, f.page_id, f.target_wiki, CAST(f.target_ns AS INTEGER) AS target_ns, f.target,
  s.resource_prefix || CASE WHEN f.target_ns <> 0 THEN c.name || ':' ELSE '' END || replace(f.target, ' ', '_') AS iri
FROM f JOIN wiki_sites s ON s.wiki = f.target_wiki
LEFT JOIN canon c ON c.wiki = f.target_wiki AND c.ns = f.target_ns AND f.target_ns <> 0
