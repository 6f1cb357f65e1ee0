-- Latest entity documents decoded into term, alias and site-link maps.
WITH latest AS (
  SELECT * FROM entity_docs d WHERE revision_id = (SELECT max(revision_id) FROM entity_docs e WHERE e.title = d.title)
), j AS (
  SELECT revision_id, ns, CAST(regexp_replace(text,
    '"(labels|descriptions|aliases|sitelinks|claims|qualifiers|snaks)"\s*:\s*\[\s*\]', '"\1":{}', 'g') AS JSON) AS doc
  FROM latest
), docs AS (
  SELECT * FROM j WHERE json_extract(doc, '$.redirect') IS NULL AND json_extract_string(doc, '$.id') IS NOT NULL
)
SELECT json_extract_string(doc, '$.id') AS id, ns, revision_id,
  CAST(map_from_entries(list_transform(json_keys(doc, '$.labels'), lambda k: {'k': k, 'v': json_extract_string(doc -> 'labels' -> k, '$.value')})) AS MAP(VARCHAR, VARCHAR)) AS labels,
  CAST(map_from_entries(list_transform(json_keys(doc, '$.descriptions'), lambda k: {'k': k, 'v': json_extract_string(doc -> 'descriptions' -> k, '$.value')})) AS MAP(VARCHAR, VARCHAR)) AS descriptions,
  CAST(map_from_entries(list_transform(json_keys(doc, '$.aliases'), lambda k: {'k': k, 'v': list_transform(CAST(doc -> 'aliases' -> k AS JSON[]), lambda a: json_extract_string(a, '$.value'))})) AS MAP(VARCHAR, VARCHAR[])) AS aliases,
  CAST(map_from_entries(list_transform(json_keys(doc, '$.sitelinks'), lambda k: {'k': k, 'v': json_extract_string(doc -> 'sitelinks' -> k, '$.title')})) AS MAP(VARCHAR, VARCHAR)) AS sitelinks,
  coalesce(list_sort(list_filter(json_keys(doc, '$.claims'), lambda k: json_array_length(doc -> 'claims' -> k) > 0)), []) AS claim_properties
FROM docs
