SELECT payment_id, account_id, batch_id, payment_date, payment_amount,
       first(payment_id) OVER alike AS original_payment_id, first(batch_id) OVER alike AS original_batch_id
FROM (SELECT DISTINCT * FROM stg_payments WHERE COLUMNS(*) IS NOT NULL AND payment_amount <> 0)
WINDOW alike AS (PARTITION BY account_id, payment_date, payment_method, payment_amount ORDER BY batch_id, payment_id)
QUALIFY batch_id <> original_batch_id
