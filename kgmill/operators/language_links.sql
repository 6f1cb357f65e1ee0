-- Top-level language links of current Main, Template and Category pages.
WITH RECURSIVE cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1 AND ns IN (0, 10, 14)
), nocomment AS (
  SELECT wiki, page_id, title, regexp_replace(regexp_replace(text, '<!--(.|\n)*?-->', '', 'g'), '<!--(.|\n)*$', '') AS body FROM cur
), strip(wiki, page_id, title, body, k) AS (
  SELECT wiki, page_id, title, body, 0 FROM nocomment
  UNION ALL
  SELECT wiki, page_id, title, regexp_replace(body, '\{\{[^{}]*\}\}', '', 'g'), k + 1 FROM strip WHERE k < 10
), top AS (
  SELECT wiki, page_id, title, body FROM strip WHERE k = 10
), found AS (
  SELECT wiki, page_id, title, unnest(regexp_extract_all(body, '\[\[\s*[A-Za-z][A-Za-z-]*\s*:[^\[\]]*\]\]')) AS m FROM top
), parts AS (
  SELECT wiki, page_id, title, lower(trim(regexp_extract(m, '^\[\[\s*([A-Za-z-]+)\s*:', 1))) AS code,
    regexp_extract(m, '^\[\[[^:]*:([^|#\]]*)', 1) AS rest
  FROM found
), norm AS (
  SELECT p.*, trim(regexp_replace(rest, '[ _]+', ' ', 'g')) AS t FROM parts p
), tgt AS (
  SELECT n.wiki, n.page_id, n.title, n.code AS target_wiki, upper(substr(t, 1, 1)) || substr(t, 2) AS target
  FROM norm n JOIN wiki_sites s ON s.wiki = n.code AND s.has_mappings AND s.wiki <> n.wiki
  WHERE length(t) > 0
)
SELECT DISTINCT t.wiki, t.page_id, t.target_wiki, t.target,
  w.resource_prefix || replace(t.title, ' ', '_') AS subject,
  s.resource_prefix || replace(t.target, ' ', '_') AS object
FROM tgt t JOIN wiki_sites w ON w.wiki = t.wiki JOIN wiki_sites s ON s.wiki = t.target_wiki
