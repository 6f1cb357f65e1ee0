-- Headings of current Main pages; comment bodies are masked but keep their line breaks.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn
    FROM page_revisions
  ) WHERE rn = 1
), masked AS (
  SELECT wiki, page_id, array_to_string(list_transform(string_split(text, '<!--'), lambda p, i:
      CASE WHEN i = 1 THEN p
           WHEN position('-->' IN p) > 0 THEN
             repeat(chr(10), length(split_part(p, '-->', 1)) - length(replace(split_part(p, '-->', 1), chr(10), '')))
             || substr(p, position('-->' IN p) + 3)
           ELSE repeat(chr(10), length(p) - length(replace(p, chr(10), ''))) END), '') AS body
  FROM cur WHERE ns = 0
), lines AS (
  SELECT wiki, page_id, unnest(string_split(body, chr(10))) AS raw,
         generate_subscripts(string_split(body, chr(10)), 1) AS line
  FROM masked
), t AS (
  SELECT wiki, page_id, line, rtrim(raw, ' ' || chr(9)) AS s FROM lines
), k AS (
  SELECT *, least(length(regexp_extract(s, '^=*')), length(regexp_extract(s, '=*$')), 6, (length(s) - 1) // 2) AS n FROM t
)
SELECT wiki, page_id, CAST(line AS INTEGER) AS line, CAST(n AS INTEGER) AS level, trim(substr(s, n + 1, length(s) - 2 * n)) AS name
FROM k WHERE n >= 2
