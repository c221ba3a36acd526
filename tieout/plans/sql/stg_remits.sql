SELECT * EXCLUDE (generated_at)
       REPLACE (remit_date::DATE AS remit_date, remit_amount::DECIMAL(12, 2) AS remit_amount)
FROM remits
