SELECT feed, record_id, count(*) AS occurrences
FROM feed_ids
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
