-- Edit sessions per page with a 60 second renewing gap.
WITH recs AS (
  SELECT wiki, page_id, ts, arg_min(feed_seq, feed_seq) AS feed_seq, arg_min(deleted, feed_seq) AS deleted
  FROM edit_feed GROUP BY wiki, page_id, ts
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 60000000 THEN 1 ELSE 0 END AS new
  FROM recs WINDOW w AS (PARTITION BY wiki, page_id ORDER BY ts)
), sess AS (
  SELECT *, sum(new) OVER (PARTITION BY wiki, page_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked
)
SELECT wiki, page_id, min(ts) AS start, max(ts) AS "end", count(*) AS edits, arg_max(feed_seq, ts) AS feed_seq, arg_max(deleted, ts) AS deleted
FROM sess GROUP BY wiki, page_id, sid
