-- Items linked to their page on each configured wiki.
WITH latest AS (
  SELECT * FROM entity_docs d WHERE revision_id = (SELECT max(revision_id) FROM entity_docs e WHERE e.title = d.title)
), items AS (
  SELECT CAST(regexp_replace(text, '"(labels|descriptions|aliases|sitelinks|claims|qualifiers|snaks)"\s*:\s*\[\s*\]', '"\1":{}', 'g') AS JSON) AS doc
  FROM latest WHERE ns = 0
), links AS (
  SELECT json_extract_string(doc, '$.id') AS id, k AS site, json_extract_string(doc -> 'sitelinks' -> k, '$.title') AS title
  FROM (SELECT doc, unnest(json_keys(doc, '$.sitelinks')) AS k FROM items WHERE json_extract(doc, '$.redirect') IS NULL)
)
SELECT l.id, w.wiki, w.resource_prefix || replace(l.title, ' ', '_') AS page
FROM links l JOIN wiki_sites w ON l.site = w.wiki || 'wiki'
