SELECT record_id AS payment_id, account_id, batch_id, record_date AS payment_date, category AS payment_method,
       original_amount, adjusted_amount, is_duplicate, is_zeroed
FROM repaired_lines
WHERE ledger = 'payment'
