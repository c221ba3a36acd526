-- Every detail line of the three ledgers with the working of the repair.
WITH numbered AS (
    SELECT line.*, line.amount AS original_amount, summary.amount AS target_amount,
           row_number() OVER (
               PARTITION BY ledger, account_id, batch_id, line.amount ORDER BY line.record_id
           ) AS occurrence,
           (sum(line.amount) OVER (PARTITION BY ledger, account_id, batch_id))::DECIMAL(22, 2) AS raw_detail_sum
    FROM feed_records AS line
    LEFT JOIN counted_summaries AS summary USING (ledger, account_id, batch_id)
    WHERE NOT line.is_summary
), candidates AS (
    SELECT *, occurrence > 1 AS is_duplicate,
           (raw_detail_sum - coalesce(target_amount, 0))::DECIMAL(22, 2) AS excess_amount,
           (is_duplicate AND sign(amount) * sign(excess_amount) = 1) IS TRUE AS is_candidate
    FROM numbered
), decided AS (
    SELECT *, is_candidate AND abs(excess_amount) >= sum(abs(amount)) OVER (
               PARTITION BY ledger, account_id, batch_id, is_candidate ORDER BY occurrence, record_id
           ) AS is_zeroed
    FROM candidates
)
SELECT *, if(is_zeroed, 0, amount)::DECIMAL(12, 2) AS adjusted_amount FROM decided
