-- The seven cycle feeds in one typed shape.
SELECT feed, ledger, is_summary, record_id, account_id, batch_id, day::DATE AS record_date, category,
       money::DECIMAL(12, 2) AS amount, left(stamp, 19)::TIMESTAMP AS generated_at
FROM (
    SELECT 'payments', 'payment', false, payment_id, account_id, batch_id,
           payment_date, payment_method, payment_amount, generated_at
    FROM payments
    UNION ALL
    SELECT 'remits', 'payment', true, remit_id, account_id, batch_id,
           remit_date, NULL, remit_amount, generated_at
    FROM remits
    UNION ALL
    SELECT 'utility_charges', 'charge', false, charge_id, account_id, batch_id,
           charge_date, charge_type, charge_amount, generated_at
    FROM utility_charges
    UNION ALL
    SELECT 'cust_charges', 'charge', true, cust_charge_id, account_id, batch_id,
           NULL, NULL, cust_charge_amount, generated_at
    FROM cust_charges
    UNION ALL
    SELECT 'adjustment_amts', 'adjustment', false, adjustment_id, account_id, batch_id,
           adj_date, reason_code, adjustment_amt, generated_at
    FROM adjustment_amts
    UNION ALL
    SELECT 'adjustments', 'adjustment', true, adjustments_id, account_id, batch_id,
           NULL, NULL, adjustments_amount, generated_at
    FROM adjustments
    UNION ALL
    SELECT 'export_rc', 'rc', true, export_id, account_id, batch_id,
           export_date, NULL, reported_rc_difference, generated_at
    FROM export_rc
) AS raw(feed, ledger, is_summary, record_id, account_id, batch_id, day, category, money, stamp)
