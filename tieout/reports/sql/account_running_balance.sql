SELECT account_id, batch_id, computed_rc_difference,
       (sum(coalesce(computed_rc_difference, 0)) OVER to_date)::DECIMAL(22, 2) AS computed_balance,
       (sum(coalesce(reported_rc_difference, 0)) OVER to_date)::DECIMAL(22, 2) AS reported_balance,
       (computed_balance - reported_balance)::DECIMAL(22, 2) AS undisclosed_balance
FROM stated_units
WINDOW to_date AS (PARTITION BY account_id ORDER BY batch_id)
