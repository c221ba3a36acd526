SELECT feed, count(record_id) AS row_count, count(DISTINCT record_id) AS distinct_ids
FROM feed_names LEFT JOIN feed_ids USING (feed)
GROUP BY feed
