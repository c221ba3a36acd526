SELECT 'accounts' AS feed, account_id AS record_id FROM accounts
UNION ALL
SELECT feed, record_id FROM feed_records
