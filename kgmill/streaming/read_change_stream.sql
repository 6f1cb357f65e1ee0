-- Every change record, projected, with a payload flag.
SELECT feed_seq, wiki, page_id, title, ts, received, deleted, xml IS NOT NULL AS has_payload FROM edit_feed
