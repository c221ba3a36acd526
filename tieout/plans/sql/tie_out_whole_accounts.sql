WITH targets AS (
    SELECT account_id, ledger, sum(amount)::DECIMAL(22, 2) AS target_amount
    FROM counted_summaries WHERE ledger <> 'rc' GROUP BY ALL
), numbered AS (
    SELECT account_id, ledger, record_id, amount,
           row_number() OVER (PARTITION BY account_id, ledger, amount ORDER BY record_id) AS occurrence,
           sum(amount) OVER (PARTITION BY account_id, ledger) - coalesce(target_amount, 0) AS excess
    FROM feed_records JOIN targets USING (account_id, ledger)
    WHERE NOT is_summary
), decided AS (
    SELECT *, is_candidate AND abs(excess) >= sum(abs(amount)) OVER (
               PARTITION BY account_id, ledger, is_candidate ORDER BY occurrence, record_id
           ) AS is_zeroed
    FROM (SELECT *, (occurrence > 1 AND sign(amount) * sign(excess) = 1) IS TRUE AS is_candidate FROM numbered)
)
SELECT account_id, ledger AS check_name, target_amount,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS raw_detail_sum,
       coalesce(sum(amount) FILTER (NOT is_zeroed), 0)::DECIMAL(22, 2) AS adjusted_detail_sum,
       count(occurrence) AS detail_rows,
       count(*) FILTER (occurrence > 1) AS duplicate_rows,
       count(*) FILTER (is_zeroed) AS zeroed_rows,
       abs(adjusted_detail_sum - target_amount) <= 0.01 AS check_passed,
       abs(adjusted_detail_sum - target_amount)::DECIMAL(22, 2) AS residual_after_dedupe
FROM targets LEFT JOIN decided USING (account_id, ledger)
GROUP BY account_id, ledger, target_amount
