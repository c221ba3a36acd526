SELECT ledger, record_id, account_id, batch_id, original_amount, raw_detail_sum, excess_amount
FROM repaired_lines
