-- Gender of person pages by dominant pronoun group.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY file_pos DESC) AS rn FROM page_revisions
  ) WHERE rn = 1 AND ns = 0 AND wiki IN ('en', 'de')
), persons AS (
  SELECT * FROM cur WHERE regexp_matches(text, '(?i)\{\{\s*[^|{}\n]*(person|persoon)')
), words AS (
  SELECT wiki, page_id, list_transform(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+'), lambda w: w) AS ws FROM persons
), counts AS (
  SELECT wiki, page_id,
    CAST(len(list_filter(ws, lambda w: CASE WHEN wiki = 'en' THEN w IN ('he', 'him', 'his') ELSE w IN ('er', 'ihm', 'sein') END)) AS BIGINT) AS m,
    CAST(len(list_filter(ws, lambda w: CASE WHEN wiki = 'en' THEN w IN ('she', 'her', 'hers') ELSE w IN ('sie', 'ihr') END)) AS BIGINT) AS f
  FROM words
)
SELECT wiki, page_id, CASE WHEN m > f THEN 'male' ELSE 'female' END AS gender, greatest(m, f) AS top_count, least(m, f) AS other_count
FROM counts WHERE greatest(m, f) > 3 AND greatest(m, f) > 2 * least(m, f)
