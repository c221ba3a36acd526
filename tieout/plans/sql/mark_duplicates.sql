SELECT ledger, record_id, account_id, batch_id, original_amount, occurrence, is_duplicate
FROM repaired_lines
