-- The row that counts for each unit in each summary.
SELECT *
FROM feed_records
WHERE is_summary AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, account_id, batch_id ORDER BY record_id DESC) = 1
