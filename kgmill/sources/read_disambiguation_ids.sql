-- Pages with the disambiguation property in page-property dumps.
WITH t AS (
  SELECT wiki, unnest(regexp_extract_all(line, '\((\d+),''((?:[^''\\]|\\.)*)'',', 0)) AS tup
  FROM pageprops_dump WHERE starts_with(line, 'INSERT INTO')
)
SELECT DISTINCT wiki, CAST(regexp_extract(tup, '^\((\d+)', 1) AS BIGINT) AS page_id
FROM t WHERE regexp_extract(tup, '^\(\d+,''(.*)'',$', 1) = 'disambiguation'
