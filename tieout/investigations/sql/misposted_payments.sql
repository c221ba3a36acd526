WITH gaps AS (
    SELECT account_id, batch_id, gap, try_cast(split_part(account_id, '-', 2) AS BIGINT) AS number
    FROM failed_gaps WHERE check_name = 'payment'
)
SELECT short.batch_id, short.account_id AS short_account_id, surplus.account_id AS over_account_id,
       surplus.gap AS amount,
       count(*) OVER (PARTITION BY short.batch_id, short.account_id)
       + count(*) OVER (PARTITION BY short.batch_id, surplus.account_id) = 2 AS is_unambiguous
FROM gaps AS short JOIN gaps AS surplus ON short.batch_id = surplus.batch_id AND short.gap = -surplus.gap
WHERE surplus.gap > 0 AND abs(short.number - surplus.number) <= 10
