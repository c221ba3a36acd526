WITH lines AS (
    SELECT ledger, batch_id, count(*) AS line_count, sum(amount) AS staged, sum(adjusted_amount) AS repaired
    FROM repaired_lines
    GROUP BY ALL
), checks AS (
    SELECT check_name AS ledger, batch_id, sum(adjusted_detail_sum) AS checked,
           sum(adjusted_detail_sum) FILTER (verdict.recon_id IS NOT NULL) AS judged,
           sum(adjusted_detail_sum) FILTER (shown.recon_id IS NOT NULL) AS exported
    FROM recon_rollup
    LEFT JOIN fct_reconciliation AS verdict USING (account_id, batch_id)
    LEFT JOIN recon_export AS shown USING (account_id, batch_id)
    GROUP BY ALL
)
SELECT ledger, batch_id,
       coalesce(line_count, 0) AS staged_rows,
       coalesce(staged, 0)::DECIMAL(22, 2) AS staged_amount,
       coalesce(repaired, 0)::DECIMAL(22, 2) AS repaired_amount,
       staged_rows AS fact_rows,
       repaired_amount AS fact_amount,
       coalesce(checked, 0)::DECIMAL(22, 2) AS checked_amount,
       coalesce(judged, 0)::DECIMAL(22, 2) AS verdict_amount,
       coalesce(exported, 0)::DECIMAL(22, 2) AS exported_amount
FROM lines FULL JOIN checks USING (ledger, batch_id)
