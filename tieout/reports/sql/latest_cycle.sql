SELECT *, (SELECT max(generated_at) FROM feed_records WHERE feed = 'payments') AS data_at
FROM cycle_kpis
QUALIFY batch_id = max(batch_id) OVER ()
