-- Last editor of each current Main page, skipping anonymous and deleted editors.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
)
SELECT c.wiki, c.page_id, w.resource_prefix || replace(c.title, ' ', '_') AS subject,
  w.page_prefix || 'User:' || replace(c.contributor_name, ' ', '_') AS editor,
  c.contributor_id, c.contributor_name
FROM cur c JOIN wiki_sites w ON c.wiki = w.wiki
WHERE c.ns = 0 AND c.contributor_id > 0 AND c.contributor_name IS NOT NULL
