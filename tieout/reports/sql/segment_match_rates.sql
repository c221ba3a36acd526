WITH placed AS (
    SELECT verdict.*, coalesce(state, '(unknown)') AS s, coalesce(service_type, '(unknown)') AS t
    FROM fct_reconciliation AS verdict LEFT JOIN accounts USING (account_id)
)
SELECT grain, state, service_type, count(*) AS units, count(*) FILTER (all_checks_passed) AS green,
       count(*) FILTER (needs_manual_review) AS manual_review,
       floor(1000 * green / count(*) + 0.5) / 10 AS match_rate_pct,
       coalesce(sum(abs(computed_rc_difference)) FILTER (abs(computed_rc_difference) > 0.01), 0)::DECIMAL(22, 2)
           AS open_rc,
       sum(total_zeroed_rows)::BIGINT AS zeroed_rows
FROM (
    SELECT *, unnest(['state_service', 'state', 'service', 'total']) AS grain,
           unnest([s, s, '(all)', '(all)']) AS state, unnest([t, '(all)', t, '(all)']) AS service_type
    FROM placed
)
GROUP BY grain, state, service_type
