-- The units that all four summaries speak for.
SELECT account_id, batch_id,
       any_value(record_date) FILTER (ledger = 'payment') AS remit_date,
       any_value(amount) FILTER (ledger = 'payment') AS remit_amount,
       any_value(amount) FILTER (ledger = 'charge') AS cust_charge_amount,
       any_value(amount) FILTER (ledger = 'adjustment') AS adjustments_amount,
       any_value(amount) FILTER (ledger = 'rc') AS reported_rc_difference,
       (cust_charge_amount + adjustments_amount - remit_amount)::DECIMAL(22, 2) AS computed_rc_difference
FROM counted_summaries
GROUP BY account_id, batch_id
HAVING count(*) = 4
