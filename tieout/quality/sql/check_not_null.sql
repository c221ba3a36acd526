WITH names(feed, id_column, money_column) AS (
    VALUES ('payments', 'payment_id', 'payment_amount'),
           ('remits', 'remit_id', 'remit_amount'),
           ('utility_charges', 'charge_id', 'charge_amount'),
           ('cust_charges', 'cust_charge_id', 'cust_charge_amount'),
           ('adjustment_amts', 'adjustment_id', 'adjustment_amt'),
           ('adjustments', 'adjustments_id', 'adjustments_amount'),
           ('export_rc', 'export_id', 'reported_rc_difference')
), named AS (SELECT * FROM feed_records JOIN names USING (feed))
SELECT feed, id_column AS column_name, record_id, batch_id FROM named WHERE record_id IS NULL
UNION ALL
SELECT feed, 'account_id', record_id, batch_id FROM named WHERE account_id IS NULL
UNION ALL
SELECT feed, money_column, record_id, batch_id FROM named WHERE amount IS NULL
