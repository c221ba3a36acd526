WITH totals AS (
    SELECT account_id, batch_id, check_name, amount AS target_amount,
           coalesce(raw_detail_sum, 0)::DECIMAL(22, 2) AS raw_detail_sum,
           coalesce(adjusted_detail_sum, 0)::DECIMAL(22, 2) AS adjusted_detail_sum,
           coalesce(detail_rows, 0) AS detail_rows,
           coalesce(duplicate_rows, 0) AS duplicate_rows,
           coalesce(zeroed_rows, 0) AS zeroed_rows,
           coalesce(zeroed_amount, 0)::DECIMAL(22, 2) AS zeroed_amount
    FROM (SELECT *, ledger AS check_name FROM counted_summaries WHERE ledger <> 'rc')
    LEFT JOIN detail_totals USING (account_id, batch_id, check_name)
)
SELECT *, zeroed_rows > 0 AS zero_out_applied,
       adjusted_detail_sum - target_amount BETWEEN -0.01 AND 0.01 AS check_passed,
       abs(adjusted_detail_sum - target_amount)::DECIMAL(22, 2) AS residual_after_dedupe
FROM totals
