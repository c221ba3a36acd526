SELECT 'fct_payments' AS relation, payment_id AS record_id, account_id, batch_id FROM fct_payments
UNION ALL
SELECT 'fct_utility_charges', charge_id, account_id, batch_id FROM fct_utility_charges
UNION ALL
SELECT 'fct_adjustments', adjustment_id, account_id, batch_id FROM fct_adjustments
UNION ALL
SELECT 'fct_reconciliation', recon_id, account_id, batch_id FROM fct_reconciliation
