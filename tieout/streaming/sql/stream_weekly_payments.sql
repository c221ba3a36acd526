SELECT date_trunc('week', payment_date)::DATE AS week_start, coalesce(payment_method, '(none)') AS payment_method,
       count(*) AS payment_rows, coalesce(sum(payment_amount), 0)::DECIMAL(22, 2) AS total_amount
FROM stg_payments
WHERE payment_date IS NOT NULL
GROUP BY 1, 2
