SELECT batch_id, accounts, match_rate_pct, open_rc, previous_batch_id, match_rate_delta,
       count(*) FILTER (NOT payment_check_passed) AS payment_failed,
       count(*) FILTER (NOT charge_check_passed) AS charge_failed,
       count(*) FILTER (NOT adjustment_check_passed) AS adjustment_failed,
       count(*) FILTER (NOT rc_check_passed) AS rc_failed,
       count(*) FILTER (shown.status = 'GREEN') AS matched_queue,
       count(*) FILTER (shown.status = 'RED') AS unmatched_queue,
       count(*) FILTER (needs_manual_review) AS manual_review_queue,
       count(sox_adjustment_note) AS approval_queue,
       count(recon_id) AS csv_rows,
       top_account_id, top_difference
FROM cycle_kpis
JOIN cycle_deltas USING (batch_id)
LEFT JOIN recon_export AS shown USING (batch_id)
LEFT JOIN (
    SELECT batch_id, account_id AS top_account_id, computed_rc_difference AS top_difference
    FROM top_open_differences WHERE place = 1
) USING (batch_id)
GROUP BY ALL
