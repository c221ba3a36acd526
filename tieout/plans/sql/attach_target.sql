SELECT ledger, record_id, account_id, batch_id, original_amount, target_amount
FROM repaired_lines
