-- Current row of each page with a valid title.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
)
SELECT wiki, page_id, ns, title, redirect_title, revision_id, ts, contributor_id, contributor_name, text, format
FROM cur
WHERE length(trim(regexp_replace(title, '\s', ' ', 'g'))) > 0 AND NOT regexp_matches(title, '[\[\]{}|<>]')
