SELECT feed, batch_id, count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added,
       count(*) AS rows_after, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_after
FROM (
    SELECT feed, batch_id, amount, false AS is_added FROM feed_records
    UNION ALL
    SELECT feed, batch_id, amount, true FROM ingest_landed_csv WHERE outcome = 'accepted' AND feed <> 'accounts'
)
GROUP BY feed, batch_id
