WITH first_copies AS (
    SELECT account_id, batch_id, ledger AS check_name, sum(DISTINCT amount) AS distinct_sum
    FROM feed_records WHERE NOT is_summary GROUP BY ALL
), trials AS (
    SELECT account_id, batch_id,
           bool_and((abs(raw_detail_sum - target_amount) <= 0.01) IS TRUE) AS raw_ties,
           bool_and((abs(coalesce(distinct_sum, 0) - target_amount) <= 0.01) IS TRUE) AS distinct_ties
    FROM recon_rollup LEFT JOIN first_copies USING (account_id, batch_id, check_name)
    GROUP BY ALL
)
SELECT batch_id, count(*) AS units, count(*) FILTER (all_checks_passed) AS green,
       count(*) FILTER (raw_ties AND rc_check_passed) AS green_unrepaired,
       count(*) FILTER (distinct_ties AND rc_check_passed) AS green_drop_all,
       count(*) FILTER (all_checks_passed AND NOT raw_ties) AS rescued,
       count(*) FILTER (all_checks_passed AND NOT distinct_ties) AS broken_by_drop_all
FROM fct_reconciliation JOIN trials USING (account_id, batch_id)
GROUP BY batch_id
