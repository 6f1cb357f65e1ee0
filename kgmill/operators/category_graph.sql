-- Category pages as concepts with broader (plain) and related (colon) links.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1 AND ns = 14
), body AS (
  SELECT wiki, page_id, title, regexp_replace(regexp_replace(text, '<!--(.|\n)*?-->', '', 'g'), '<!--(.|\n)*$', '') AS b FROM cur
), found AS (
  SELECT wiki, page_id, title, unnest(regexp_extract_all(b, '\[\[[^\[\]]*\]\]')) AS m FROM body
), parts AS (
  SELECT wiki, page_id, title, starts_with(m, '[[:') AS colon,
    lower(trim(regexp_extract(m, '^\[\[:?([^:|\[\]]*):', 1))) AS prefix,
    regexp_extract(m, '^\[\[:?[^:|\[\]]*:([^|\]]*)', 1) AS rest
  FROM found WHERE regexp_matches(m, '^\[\[:?[^:|\[\]]*:')
), cats AS (
  SELECT p.*, trim(regexp_replace(p.rest, '[ _]+', ' ', 'g')) AS t
  FROM parts p WHERE EXISTS (SELECT 1 FROM ns_names n WHERE n.wiki = p.wiki AND n.ns = 14 AND lower(n.name) = p.prefix)
)
SELECT DISTINCT wiki, page_id, substr(title, position(':' IN title) + 1) AS category,
  upper(substr(t, 1, 1)) || substr(t, 2) AS related,
  CASE WHEN colon THEN 'related' ELSE 'broader' END AS relation
FROM cats WHERE length(t) > 0
