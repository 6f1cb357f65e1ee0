-- rdfs:label of current Main pages and categories.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
)
SELECT c.wiki, c.page_id,
  CASE WHEN c.ns = 0 THEN 'labels' ELSE 'category_labels' END AS dataset,
  w.resource_prefix || replace(c.title, ' ', '_') AS subject,
  'http://www.w3.org/2000/01/rdf-schema#label' AS predicate,
  CASE WHEN c.ns = 14 AND position(':' IN c.title) > 0 THEN substr(c.title, position(':' IN c.title) + 1) ELSE c.title END AS value,
  w.iso_code AS language
FROM cur c JOIN wiki_sites w ON c.wiki = w.wiki
WHERE c.ns IN (0, 14)
