SELECT ledger, account_id, batch_id, amount, count(*) AS occurrences, min(record_id) AS first_record_id,
       max(generated_at) AS last_seen_at
FROM feed_records
WHERE NOT is_summary AND account_id IS NOT NULL AND amount <> 0
GROUP BY ALL
HAVING count(*) > 1
