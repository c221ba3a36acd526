SELECT * EXCLUDE (generated_at)
       REPLACE (charge_date::DATE AS charge_date, charge_amount::DECIMAL(12, 2) AS charge_amount)
FROM utility_charges
