-- The format strings are the messages as they appear in exports.
WITH findings AS (
    SELECT account_id, batch_id,
           sum(zeroed_rows)::BIGINT AS total_zeroed_rows,
           sum(zeroed_amount)::DECIMAL(22, 2) AS total_zeroed_amount,
           CASE WHEN bool_or(NOT check_passed) THEN false WHEN count(check_passed) = 3 THEN true END AS detail_ties,
           string_agg(
               format('zero-out: {} duplicate {} row(s) totaling ${} zeroed',
                      zeroed_rows, check_name, zeroed_amount::VARCHAR),
               '; ' ORDER BY check_name DESC
           ) FILTER (zero_out_applied) AS repairs,
           string_agg(
               format('{} detail off by ${} after dedupe — manual review', check_name, residual_after_dedupe::VARCHAR),
               '; ' ORDER BY check_name DESC
           ) FILTER (NOT check_passed) AS failures
    FROM recon_rollup
    GROUP BY account_id, batch_id
)
SELECT concat(account_id, '|', batch_id) AS recon_id, unit.*, checks.* EXCLUDE (account_id, batch_id),
       rc_check_passed, total_zeroed_rows, total_zeroed_amount,
       detail_ties AND rc_check_passed AS all_checks_passed,
       if(all_checks_passed, 'GREEN', 'RED') AS status,
       NOT detail_ties AS needs_manual_review,
       concat_ws('; ', repairs, failures, CASE
           WHEN NOT rc_check_passed THEN format('R-C mismatch: computed ${} vs reported ${}',
                                                computed_rc_difference::VARCHAR, reported_rc_difference::VARCHAR)
           WHEN rc_check_passed AND abs(computed_rc_difference) > 0.01
               THEN format('known R-C difference of ${} disclosed on export', computed_rc_difference::VARCHAR)
       END) AS notes,
       format(
           'SOX adjustment note: {} duplicate record(s) zeroed (payments {}, charges {}, adjustments {}) '
           'totaling ${} to reconcile detail to summary. Original amounts preserved — duplicates zeroed, '
           'no real amounts altered. Requires manager approval.',
           nullif(total_zeroed_rows, 0), payment_zeroed_rows, charge_zeroed_rows, adjustment_zeroed_rows,
           total_zeroed_amount::VARCHAR
       ) AS sox_adjustment_note,
       if(sox_adjustment_note IS NULL, NULL, 'PENDING MANAGER APPROVAL') AS approval_status
FROM stated_units AS unit
JOIN pivot_checks AS checks USING (account_id, batch_id)
JOIN findings USING (account_id, batch_id)
JOIN (SELECT account_id, batch_id, rc_check_passed FROM rc_check) USING (account_id, batch_id)
