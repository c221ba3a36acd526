SELECT feed, batch_id, count(*) AS row_count,
       count(*) FILTER (generated_at > first_at) AS late_rows,
       coalesce(sum(amount) FILTER (generated_at > first_at), 0)::DECIMAL(22, 2) AS late_amount,
       count(DISTINCT account_id) FILTER (generated_at > first_at) AS late_accounts,
       max(generated_at::DATE - first_at::DATE) AS max_delay_days
FROM (SELECT *, min(generated_at) OVER (PARTITION BY batch_id) AS first_at FROM feed_records)
GROUP BY feed, batch_id
