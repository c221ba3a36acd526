SELECT feed, split_part(record_id, '-', 1) AS prefix, max(split_part(record_id, '-', 2)::BIGINT) AS high_water
FROM feed_ids
GROUP BY ALL
