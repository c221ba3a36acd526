SELECT * EXCLUDE (generated_at)
       REPLACE (export_date::DATE AS export_date, reported_rc_difference::DECIMAL(12, 2) AS reported_rc_difference)
FROM export_rc
