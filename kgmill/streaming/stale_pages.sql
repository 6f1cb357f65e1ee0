-- The 5000 oldest live pages not refreshed for 30 days before 2025-02-10.
WITH ordered AS (
  SELECT *, max(ts) OVER (PARTITION BY wiki, page_id ORDER BY received, feed_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM edit_feed
), accepted AS (
  SELECT * FROM ordered WHERE before_max IS NULL OR ts > before_max
), last AS (
  SELECT wiki, page_id, max(ts) AS event_ts, arg_max(deleted, ts) AS deleted FROM accepted GROUP BY wiki, page_id
), cand AS (
  SELECT * FROM last WHERE NOT deleted AND event_ts < TIMESTAMP '2025-02-10 00:00:00' - INTERVAL 30 DAYS
)
SELECT wiki, page_id, event_ts, CAST(row_number() OVER (ORDER BY event_ts, wiki, page_id) AS INTEGER) AS rank
FROM cand ORDER BY event_ts, wiki, page_id LIMIT 5000
