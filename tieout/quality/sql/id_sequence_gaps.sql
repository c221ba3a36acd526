SELECT feed, number + 1 AS first_missing, lead(number) OVER (PARTITION BY feed ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_count
FROM (SELECT feed, split_part(record_id, '-', 2)::BIGINT AS number FROM feed_ids)
QUALIFY missing_count > 0
