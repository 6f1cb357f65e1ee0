-- Redirect edges whose ends share wiki and namespace (targets of clean redirect titles).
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
), t AS (
  SELECT wiki, page_id, ns, title, trim(regexp_replace(split_part(redirect_title, '#', 1), '[ _]+', ' ', 'g')) AS x FROM cur
), p AS (
  SELECT t.*, a.ns AS hit FROM t
  LEFT JOIN (SELECT DISTINCT wiki, lower(name) AS k, ns FROM ns_names WHERE name <> '') a
    ON a.wiki = t.wiki AND position(':' IN t.x) > 0 AND a.k = lower(trim(split_part(t.x, ':', 1)))
  WHERE NOT EXISTS (SELECT 1 FROM wiki_sites s WHERE s.wiki <> t.wiki AND position(':' IN t.x) > 0
                    AND s.wiki = lower(trim(split_part(t.x, ':', 1))))
), q AS (
  SELECT *, coalesce(hit, 0) AS tns,
    CASE WHEN hit IS NOT NULL THEN trim(substr(x, position(':' IN x) + 1)) ELSE x END AS y FROM p
)
SELECT q.wiki, q.page_id, w.resource_prefix || replace(q.title, ' ', '_') AS subject,
  w.resource_prefix || CASE WHEN q.tns <> 0 THEN c.name || ':' ELSE '' END
    || replace(upper(substr(q.y, 1, 1)) || substr(q.y, 2), ' ', '_') AS object
FROM q JOIN wiki_sites w ON w.wiki = q.wiki
LEFT JOIN canon c ON c.wiki = q.wiki AND c.ns = q.tns AND q.tns <> 0
WHERE q.tns = q.ns
