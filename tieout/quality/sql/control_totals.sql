WITH checked AS (SELECT *, check_name AS ledger FROM recon_rollup WHERE target_amount IS NOT NULL)
SELECT ledger AS check_name, batch_id, coalesce(sum(COLUMNS('_total$')), 0)::DECIMAL(22, 2)
FROM (
    SELECT ledger, batch_id, original_amount AS raw_total, if(is_zeroed, original_amount, 0) AS zeroed_total,
           if(check_name IS NULL, adjusted_amount, 0) AS unchecked_total
    FROM repaired_lines LEFT JOIN checked USING (ledger, account_id, batch_id)
    UNION ALL BY NAME
    SELECT ledger, batch_id, target_amount AS target_total, adjusted_detail_sum - target_amount AS gap_total
    FROM checked
)
GROUP BY ledger, batch_id
