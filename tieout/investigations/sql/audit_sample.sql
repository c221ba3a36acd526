SELECT ledger,
       (sum(abs(amount)) OVER (PARTITION BY ledger ORDER BY record_id ROWS UNBOUNDED PRECEDING))::DECIMAL(22, 2)
           AS running_total,
       record_id, account_id, batch_id, original_amount,
       floor(running_total)::BIGINT // 1000 - floor(running_total - abs(amount))::BIGINT // 1000 AS hits
FROM repaired_lines
WHERE is_zeroed
QUALIFY hits > 0
