SELECT record_id, account_id, batch_id, original_amount, is_duplicate, is_zeroed, adjusted_amount,
       target_amount, raw_detail_sum, excess_amount
FROM repaired_lines
WHERE ledger = 'adjustment'
