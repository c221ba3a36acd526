SELECT * EXCLUDE (generated_at)
       REPLACE (payment_date::DATE AS payment_date, payment_amount::DECIMAL(12, 2) AS payment_amount)
FROM payments
