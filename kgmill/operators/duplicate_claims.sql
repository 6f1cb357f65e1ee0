-- Claims whose property and value repeat on the same item.
WITH latest AS (
  SELECT * FROM entity_docs d WHERE revision_id = (SELECT max(revision_id) FROM entity_docs e WHERE e.title = d.title)
), docs AS (
  SELECT CAST(regexp_replace(text, '"(labels|descriptions|aliases|sitelinks|claims|qualifiers|snaks)"\s*:\s*\[\s*\]', '"\1":{}', 'g') AS JSON) AS doc
  FROM latest
), c AS (
  SELECT json_extract_string(doc, '$.id') AS id, p AS property, unnest(CAST(doc -> 'claims' -> p AS JSON[])) AS claim
  FROM (SELECT doc, unnest(json_keys(doc, '$.claims')) AS p FROM docs WHERE json_extract(doc, '$.redirect') IS NULL)
), v AS (
  SELECT id, property, json_extract_string(claim, '$.id') AS claim_id,
    CAST(json_extract(claim, '$.mainsnak.datavalue.value') AS VARCHAR) AS vkey
  FROM c WHERE json_extract_string(claim, '$.mainsnak.snaktype') = 'value' AND json_extract(claim, '$.mainsnak.datavalue.value') IS NOT NULL
)
SELECT id, property, claim_id, substr(claim_id, position('$' IN claim_id) + 1, 5) AS suffix
FROM v WHERE (id, property, vkey) IN (SELECT id, property, vkey FROM v GROUP BY ALL HAVING count(*) >= 2)
