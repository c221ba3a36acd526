SELECT * EXCLUDE (generated_at)
       REPLACE (adjustments_amount::DECIMAL(12, 2) AS adjustments_amount)
FROM adjustments
