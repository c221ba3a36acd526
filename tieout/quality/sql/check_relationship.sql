SELECT * FROM fact_rows ANTI JOIN accounts USING (account_id) WHERE account_id IS NOT NULL
