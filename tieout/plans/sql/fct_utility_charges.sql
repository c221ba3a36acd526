SELECT record_id AS charge_id, account_id, batch_id, record_date AS charge_date, category AS charge_type,
       original_amount, adjusted_amount, is_duplicate, is_zeroed
FROM repaired_lines
WHERE ledger = 'charge'
