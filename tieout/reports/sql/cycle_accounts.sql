SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY account_id) AS place,
       account_id, customer_name, status
FROM fct_reconciliation JOIN accounts USING (account_id)
