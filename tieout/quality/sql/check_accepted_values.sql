SELECT feed, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'accounts', 'service_type', service_type FROM accounts
    WHERE service_type NOT IN ('Power', 'Heat', 'Water', 'Power+Heat')
    UNION ALL
    SELECT 'payments', 'payment_method', payment_method FROM payments
    WHERE payment_method NOT IN ('Debit', 'Card', 'Cheque', 'Kiosk')
    UNION ALL
    SELECT 'utility_charges', 'charge_type', charge_type FROM utility_charges
    WHERE charge_type NOT IN ('Usage', 'Network', 'Standing', 'Levy', 'Tax')
    UNION ALL
    SELECT 'adjustment_amts', 'reason_code', reason_code FROM adjustment_amts
    WHERE reason_code NOT IN ('FEE_REFUND', 'READ_FIX', 'COURTESY', 'BOUNCE_FEE', 'PLAN_SETTLE', 'CLOSE_OUT')
) AS unlisted(feed, column_name, bad_value)
GROUP BY ALL
