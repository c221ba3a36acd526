SELECT * EXCLUDE (generated_at)
       REPLACE (cust_charge_amount::DECIMAL(12, 2) AS cust_charge_amount)
FROM cust_charges
