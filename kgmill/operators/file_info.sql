-- Current non-redirect file pages with extension and media type.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
), f AS (
  SELECT c.wiki, c.page_id, w.page_prefix,
    replace(substr(c.title, position(':' IN c.title) + 1), ' ', '_') AS name
  FROM cur c JOIN wiki_sites w ON c.wiki = w.wiki
  WHERE c.ns = 6 AND c.redirect_title IS NULL
), e AS (
  SELECT *, CASE WHEN position('.' IN name) > 0 THEN lower(regexp_extract(name, '\.([^.]*)$', 1)) END AS extension FROM f
), m AS (
  SELECT *, CASE extension
      WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' WHEN 'png' THEN 'image/png'
      WHEN 'gif' THEN 'image/gif' WHEN 'svg' THEN 'image/svg+xml' WHEN 'tif' THEN 'image/tiff'
      WHEN 'tiff' THEN 'image/tiff' WHEN 'ogg' THEN 'audio/ogg' WHEN 'pdf' THEN 'application/pdf'
      ELSE 'application/octet-stream' END AS mime
  FROM e
)
SELECT wiki, page_id, name, extension, mime, starts_with(mime, 'image/') AS is_image,
  page_prefix || 'Special:FilePath/' || name AS url
FROM m
