-- The first arrival of each (wiki, page_id, ts).
SELECT wiki, page_id, ts, feed_seq, received, deleted, title FROM (
  SELECT *, row_number() OVER (PARTITION BY wiki, page_id, ts ORDER BY received, feed_seq) AS rn FROM edit_feed
) WHERE rn = 1
