SELECT ledger, record_id, account_id, batch_id, original_amount, occurrence,
       (sum(amount) OVER (
           PARTITION BY ledger, account_id, batch_id, sign(amount) ORDER BY occurrence, record_id
       ))::DECIMAL(22, 2) AS running_total
FROM repaired_lines
WHERE is_duplicate AND amount <> 0
