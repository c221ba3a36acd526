SELECT record_id AS adjustment_id, account_id, batch_id, record_date AS adj_date, category AS reason_code,
       original_amount, adjusted_amount, is_duplicate, is_zeroed
FROM repaired_lines
WHERE ledger = 'adjustment'
