SELECT batch_id, min(remit_date) AS cycle_date, count(*) AS accounts,
       count(*) FILTER (all_checks_passed) AS green, count(*) - green AS red,
       count(*) FILTER (needs_manual_review) AS manual_review,
       floor(1000 * green / count(*) + 0.5) / 10 AS match_rate_pct,
       coalesce(sum(abs(computed_rc_difference)) FILTER (abs(computed_rc_difference) > 0.01), 0)::DECIMAL(22, 2)
           AS open_rc,
       sum(total_zeroed_rows)::BIGINT AS zeroed_rows
FROM fct_reconciliation
GROUP BY batch_id
