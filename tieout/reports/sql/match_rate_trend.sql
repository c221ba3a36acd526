SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place, accounts, green, red, match_rate_pct,
       100 * sum(green) OVER recent / sum(accounts) OVER recent AS trailing_rate_pct,
       match_rate_pct < 75 AS alert, batch_id = max(batch_id) OVER () AS is_latest
FROM cycle_kpis
WINDOW recent AS (ORDER BY batch_id ROWS 5 PRECEDING)
