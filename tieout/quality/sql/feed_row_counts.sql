SELECT feed, count(record_id) AS row_count FROM feed_names LEFT JOIN feed_ids USING (feed) GROUP BY feed
