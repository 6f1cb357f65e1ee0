-- Four statements per current Main page.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
), b AS (
  SELECT c.wiki, c.page_id, w.resource_prefix || replace(c.title, ' ', '_') AS r,
    w.page_prefix || replace(c.title, ' ', '_') AS d, w.iso_code
  FROM cur c JOIN wiki_sites w ON c.wiki = w.wiki WHERE c.ns = 0
)
SELECT wiki, page_id, r AS subject, 'http://xmlns.com/foaf/0.1/isPrimaryTopicOf' AS predicate, d AS value FROM b
UNION ALL SELECT wiki, page_id, d, 'http://xmlns.com/foaf/0.1/primaryTopic', r FROM b
UNION ALL SELECT wiki, page_id, d, 'http://purl.org/dc/elements/1.1/language', iso_code FROM b
UNION ALL SELECT wiki, page_id, d, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'http://xmlns.com/foaf/0.1/Document' FROM b
