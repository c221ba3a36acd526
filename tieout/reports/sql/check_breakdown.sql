SELECT recon_id, check_name, raw_detail_sum AS raw_amount, adjusted_detail_sum AS repaired_amount, target_amount,
       (adjusted_detail_sum - target_amount)::DECIMAL(22, 2) AS gap, check_passed AS passed, false AS known_difference
FROM fct_reconciliation JOIN recon_rollup USING (account_id, batch_id)
UNION ALL
SELECT recon_id, 'rc', computed_rc_difference, computed_rc_difference, reported_rc_difference,
       (computed_rc_difference - reported_rc_difference)::DECIMAL(22, 2), rc_check_passed,
       contains(notes, 'known R-C difference')
FROM fct_reconciliation
