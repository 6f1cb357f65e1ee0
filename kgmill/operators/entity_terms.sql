-- Labels, descriptions and aliases of items, one row per value.
WITH latest AS (
  SELECT * FROM entity_docs d WHERE revision_id = (SELECT max(revision_id) FROM entity_docs e WHERE e.title = d.title)
), docs AS (
  SELECT CAST(regexp_replace(text, '"(labels|descriptions|aliases|sitelinks|claims|qualifiers|snaks)"\s*:\s*\[\s*\]', '"\1":{}', 'g') AS JSON) AS doc
  FROM latest WHERE ns = 0
), items AS (
  SELECT json_extract_string(doc, '$.id') AS id, doc FROM docs WHERE json_extract(doc, '$.redirect') IS NULL
), terms AS (
  SELECT id, 'label' AS kind, k AS language, json_extract_string(doc -> 'labels' -> k, '$.value') AS value
  FROM (SELECT id, doc, unnest(json_keys(doc, '$.labels')) AS k FROM items)
  UNION ALL
  SELECT id, 'description', k, json_extract_string(doc -> 'descriptions' -> k, '$.value')
  FROM (SELECT id, doc, unnest(json_keys(doc, '$.descriptions')) AS k FROM items)
  UNION ALL
  SELECT id, 'alias', k, json_extract_string(a, '$.value')
  FROM (SELECT id, k, unnest(CAST(doc -> 'aliases' -> k AS JSON[])) AS a
        FROM (SELECT id, doc, unnest(json_keys(doc, '$.aliases')) AS k FROM items))
)
SELECT DISTINCT id, 'http://kg.example/entity/' || id AS subject, kind, language, value,
  language IN (SELECT iso_code FROM wiki_sites) AS known
FROM terms
