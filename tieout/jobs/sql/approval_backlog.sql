WITH spans AS (
    SELECT abs(total_zeroed_amount) AS amount, data_at::DATE AS opens,
           if(approval_status IN ('APPROVED', 'REJECTED'), decided_at::DATE, NULL) AS closes
    FROM merge_approvals
), days AS (
    SELECT unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE AS day
    FROM spans
)
SELECT day AS backlog_date, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(opens) FILTER (closes IS DISTINCT FROM day) AS open_units,
       coalesce(sum(amount) FILTER (closes IS DISTINCT FROM day), 0)::DECIMAL(22, 2) AS open_amount
FROM days LEFT JOIN spans ON day BETWEEN opens AND coalesce(closes, DATE '9999-12-31')
GROUP BY day
