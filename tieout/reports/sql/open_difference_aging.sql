WITH credits AS (
    SELECT account_id, -sum(computed_rc_difference) AS credit
    FROM stated_units WHERE computed_rc_difference < -0.01 GROUP BY ALL
), shortfalls AS (
    SELECT account_id, batch_id, computed_rc_difference AS shortfall,
           sum(computed_rc_difference) OVER (PARTITION BY account_id ORDER BY batch_id) - shortfall AS owed_before,
           (SELECT max(remit_date) FROM stated_units) - remit_date AS age_days
    FROM stated_units WHERE computed_rc_difference > 0.01
)
SELECT account_id, batch_id, shortfall,
       (shortfall - greatest(coalesce(credit, 0) - owed_before, 0))::DECIMAL(22, 2) AS open_amount, age_days,
       CASE WHEN age_days > 90 THEN 'over 90' WHEN age_days > 60 THEN '61-90' WHEN age_days > 30 THEN '31-60'
            WHEN age_days >= 0 THEN '0-30' ELSE 'undated' END AS age_band
FROM shortfalls LEFT JOIN credits USING (account_id)
WHERE open_amount > 0
