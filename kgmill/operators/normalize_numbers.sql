-- First locale number of population, employee, discharge and elevation arguments.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn FROM page_revisions
  ) WHERE rn = 1 AND ns = 0
), lines AS (
  SELECT wiki, page_id, unnest(string_split(text, chr(10))) AS l, generate_subscripts(string_split(text, chr(10)), 1) AS line FROM cur
), args AS (
  SELECT wiki, page_id, line, regexp_extract(l, '^[ \t]*\|[ \t]*([^=|]*?)[ \t]*=', 1) AS key,
    trim(regexp_extract(l, '^[ \t]*\|[^=|]*=(.*)$', 1), ' ' || chr(9)) AS raw
  FROM lines WHERE regexp_matches(l, '^[ \t]*\|[ \t]*[^=|]*?[ \t]*=')
), pat AS (
  SELECT *, CASE WHEN wiki IN ('de', 'nl') THEN '([-−]?)(\d{1,3}(?:\.\d{3})+|\d+)(?:,(\d+))?(.*)$'
                 WHEN wiki = 'fr' THEN '([-−]?)(\d{1,3}(?:[ ' || chr(160) || ']\d{3})+|\d+)(?:,(\d+))?(.*)$'
                 ELSE '([-−]?)(\d{1,3}(?:,\d{3})+|\d+)(?:\.(\d+))?(.*)$' END AS p
  FROM args WHERE key IN ('population', 'num_employees', 'discharge', 'elevation')
), parts AS (
  SELECT *, regexp_matches(raw, p) AS found, regexp_extract(raw, p, 1) AS sign,
    regexp_replace(regexp_extract(raw, p, 2), '[^0-9]', '', 'g') AS whole, regexp_extract(raw, p, 3) AS frac,
    regexp_extract(raw, p, 4) AS after
  FROM pat
), val AS (
  SELECT *, CASE WHEN found THEN CAST(whole || '.' || CASE WHEN frac = '' THEN '0' ELSE frac END AS DECIMAL(38, 10))
    * CASE WHEN regexp_matches(after, '^\s*(?i:thousand)\b') THEN 1000 ELSE 1 END
    * CASE WHEN sign = '' THEN 1 ELSE -1 END END AS x
  FROM parts
)
SELECT wiki, page_id, CAST(line AS INTEGER) AS line, key, raw, CAST(floor(x + 0.5) AS BIGINT) AS number, x IS NULL AS rejected FROM val
