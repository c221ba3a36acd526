WITH trials AS (
    SELECT recon_id, tolerance, count(*) FILTER (abs(gap) <= tolerance) = 4 AS is_green, sum(abs(gap)) AS gaps,
           bool_or(check_name <> 'rc' AND abs(gap) > tolerance) AS is_reviewed
    FROM (SELECT *, unnest([0, 0.01, 0.05, 1, 5, 25]::DECIMAL(12, 2)[]) AS tolerance FROM check_breakdown)
    GROUP BY recon_id, tolerance
)
SELECT batch_id, tolerance, count(*) AS units, count(*) FILTER (is_green) AS green,
       count(*) FILTER (is_reviewed) AS manual_review,
       coalesce(sum(gaps) FILTER (is_green), 0)::DECIMAL(22, 2) AS forgiven_amount
FROM fct_reconciliation JOIN trials USING (recon_id)
GROUP BY batch_id, tolerance
