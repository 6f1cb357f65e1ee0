-- The relational page table of current pages.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
)
SELECT wiki, page_id, ns,
  replace(CASE WHEN ns <> 0 AND position(':' IN title) > 0 THEN substr(title, position(':' IN title) + 1) ELSE title END, ' ', '_') AS title,
  redirect_title IS NOT NULL AS is_redirect, revision_id AS latest_revision_id,
  CAST(octet_length(encode(text)) AS BIGINT) AS len_bytes, ts AS touched
FROM cur
