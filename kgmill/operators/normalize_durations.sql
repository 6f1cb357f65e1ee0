-- Album lengths and runtimes in seconds.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn FROM page_revisions
  ) WHERE rn = 1 AND ns = 0
), lines AS (
  SELECT wiki, page_id, unnest(string_split(text, chr(10))) AS l, generate_subscripts(string_split(text, chr(10)), 1) AS line FROM cur
), marked AS (
  SELECT *, CASE WHEN regexp_matches(l, '^[ \t]*\{\{') THEN trim(regexp_extract(l, '^[ \t]*\{\{([^|{}]*)', 1)) END AS opener
  FROM lines
), ctx AS (
  SELECT *, last_value(opener IGNORE NULLS) OVER (PARTITION BY wiki, page_id ORDER BY line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmpl
  FROM marked
), args AS (
  SELECT wiki, page_id, line, tmpl, regexp_extract(l, '^[ \t]*\|[ \t]*([^=|]*?)[ \t]*=', 1) AS key,
    trim(regexp_extract(l, '^[ \t]*\|[^=|]*=(.*)$', 1), ' ' || chr(9)) AS raw
  FROM ctx WHERE regexp_matches(l, '^[ \t]*\|[ \t]*[^=|]*?[ \t]*=')
), sel AS (
  SELECT * FROM args WHERE key = 'runtime' OR (key = 'length' AND contains(lower(coalesce(tmpl, '')), 'album'))
), v AS (
  SELECT *, trim(raw) AS t FROM sel
), s AS (
  SELECT *, CASE
    WHEN regexp_matches(t, '^\d+:\d{1,2}:\d{1,2}$') THEN
      CAST(split_part(t, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(t, ':', 2) AS DOUBLE) * 60 + CAST(split_part(t, ':', 3) AS DOUBLE)
    WHEN regexp_matches(t, '^\d+:\d{1,2}$') THEN CAST(split_part(t, ':', 1) AS DOUBLE) * 60 + CAST(split_part(t, ':', 2) AS DOUBLE)
    WHEN regexp_matches(t, '^\{\{\s*[Dd]uration\s*\|.*\}\}$') AND regexp_matches(t, '\|\s*[hms]\s*=\s*\d') THEN
      coalesce(TRY_CAST(nullif(regexp_extract(t, '\|\s*h\s*=\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE), 0) * 3600
      + coalesce(TRY_CAST(nullif(regexp_extract(t, '\|\s*m\s*=\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE), 0) * 60
      + coalesce(TRY_CAST(nullif(regexp_extract(t, '\|\s*s\s*=\s*(\d+(?:\.\d+)?)', 1), '') AS DOUBLE), 0)
    WHEN regexp_matches(t, '^(\s*\d+\s*(min|minutes|minute|s|sec|seconds|h|hours|hour)\s*)+$') THEN
      list_sum(list_transform(regexp_extract_all(t, '\d+\s*[a-z]+'), lambda x:
        CAST(regexp_extract(x, '^\d+') AS DOUBLE) * CASE regexp_extract(x, '[a-z]+$')
          WHEN 'min' THEN 60 WHEN 'minute' THEN 60 WHEN 'minutes' THEN 60
          WHEN 'h' THEN 3600 WHEN 'hour' THEN 3600 WHEN 'hours' THEN 3600 ELSE 1 END))
    END AS seconds
  FROM v
)
SELECT wiki, page_id, CAST(line AS INTEGER) AS line, key, raw, seconds, seconds IS NULL AS rejected FROM s
