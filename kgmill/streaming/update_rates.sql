-- Distinct pages per sliding window, by expanding every record into each window that holds it.
WITH recs AS (
  SELECT DISTINCT wiki, page_id, CAST(floor(epoch(ts) / 60) AS BIGINT) * 60 AS m FROM edit_feed
), lens AS (
  SELECT unnest([60, 300, 3600, 86400]) AS l
), spread AS (
  SELECT l, wiki, page_id, unnest(range(m - l + 60, m + 60, 60)) AS s FROM recs, lens
)
SELECT CAST(l AS INTEGER) AS window_seconds, make_timestamp(s * 1000000) AS window_start,
  count(DISTINCT (wiki, page_id)) AS pages
FROM spread GROUP BY l, s
