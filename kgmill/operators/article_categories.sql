-- Category links, without a leading colon, of current Main pages.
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
  ) WHERE rn = 1 AND ns = 0
), body AS (
  SELECT wiki, page_id, regexp_replace(regexp_replace(text, '<!--(.|\n)*?-->', '', 'g'), '<!--(.|\n)*$', '') AS b FROM cur
), found AS (
  SELECT wiki, page_id, unnest(regexp_extract_all(b, '\[\[[^\[\]]*\]\]')) AS m FROM body
), parts AS (
  SELECT wiki, page_id, lower(trim(regexp_extract(m, '^\[\[([^:|\[\]]*):', 1))) AS prefix,
    regexp_extract(m, '^\[\[[^:|\[\]]*:([^|\]]*)', 1) AS rest
  FROM found WHERE NOT starts_with(m, '[[:') AND regexp_matches(m, '^\[\[[^:|\[\]]*:')
), cats AS (
  SELECT p.wiki, p.page_id, trim(regexp_replace(p.rest, '[ _]+', ' ', 'g')) AS t
  FROM parts p WHERE EXISTS (SELECT 1 FROM ns_names n WHERE n.wiki = p.wiki AND n.ns = 14 AND lower(n.name) = p.prefix)
), named AS (
  SELECT wiki, page_id, upper(substr(t, 1, 1)) || substr(t, 2) AS category FROM cats WHERE length(t) > 0
)
SELECT DISTINCT c.wiki, c.page_id, c.category,
  w.resource_prefix || n.name || ':' || replace(c.category, ' ', '_') AS object
FROM named c JOIN wiki_sites w ON w.wiki = c.wiki
JOIN canon n ON n.wiki = c.wiki AND n.ns = 14
