SELECT * EXCLUDE (generated_at)
       REPLACE (adj_date::DATE AS adj_date, adjustment_amt::DECIMAL(12, 2) AS adjustment_amt)
FROM adjustment_amts
