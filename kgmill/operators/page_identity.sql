-- Page id, revision id and derived-from statements of every current page.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
), base AS (
  SELECT c.*, w.resource_prefix || replace(c.title, ' ', '_') AS subject, w.page_prefix
  FROM cur c JOIN wiki_sites w ON c.wiki = w.wiki
)
SELECT wiki, page_id, subject, 'http://kg.example/ontology/wikiPageID' AS predicate,
  CAST(page_id AS VARCHAR) AS value, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype FROM base
UNION ALL
SELECT wiki, page_id, subject, 'http://kg.example/ontology/wikiPageRevisionID',
  CAST(revision_id AS VARCHAR), 'http://www.w3.org/2001/XMLSchema#integer' FROM base
UNION ALL
SELECT wiki, page_id, subject, 'http://www.w3.org/ns/prov#wasDerivedFrom',
  page_prefix || replace(title, ' ', '_') || '?oldid=' || CAST(revision_id AS VARCHAR), NULL FROM base
