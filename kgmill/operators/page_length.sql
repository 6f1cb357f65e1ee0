-- UTF-16 length of current Main pages: code points plus one per supplementary character.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
)
SELECT c.wiki, c.page_id, w.resource_prefix || replace(c.title, ' ', '_') AS subject,
  CAST(length(c.text) + length(regexp_replace(c.text, '[\x{0}-\x{FFFF}]', '', 'g')) AS BIGINT) AS length
FROM cur c JOIN wiki_sites w ON c.wiki = w.wiki
WHERE c.ns = 0
