SELECT relation, layer, if(layer = 'marts', 'table', 'view') AS kind, row_count, width::BIGINT AS column_count
FROM (
    SELECT 'stg_accounts', 'staging', 6, count(*) FROM stg_accounts
    UNION ALL SELECT 'stg_payments', 'staging', 6, count(*) FROM stg_payments
    UNION ALL SELECT 'stg_remits', 'staging', 5, count(*) FROM stg_remits
    UNION ALL SELECT 'stg_utility_charges', 'staging', 6, count(*) FROM stg_utility_charges
    UNION ALL SELECT 'stg_cust_charges', 'staging', 4, count(*) FROM stg_cust_charges
    UNION ALL SELECT 'stg_adjustment_amts', 'staging', 6, count(*) FROM stg_adjustment_amts
    UNION ALL SELECT 'stg_adjustments', 'staging', 4, count(*) FROM stg_adjustments
    UNION ALL SELECT 'stg_export_rc', 'staging', 5, count(*) FROM stg_export_rc
    UNION ALL SELECT 'int_payments_zeroed', 'intermediate', 10, count(*) FROM payments_zeroed
    UNION ALL SELECT 'int_charges_zeroed', 'intermediate', 10, count(*) FROM charges_zeroed
    UNION ALL SELECT 'int_adjustments_zeroed', 'intermediate', 10, count(*) FROM adjustments_zeroed
    UNION ALL SELECT 'int_recon_rollup', 'intermediate', 13, count(*) FROM recon_rollup
    UNION ALL SELECT 'dim_account', 'marts', 6, count(*) FROM dim_account
    UNION ALL SELECT 'fct_payments', 'marts', 9, count(*) FROM fct_payments
    UNION ALL SELECT 'fct_utility_charges', 'marts', 9, count(*) FROM fct_utility_charges
    UNION ALL SELECT 'fct_adjustments', 'marts', 9, count(*) FROM fct_adjustments
    UNION ALL SELECT 'fct_reconciliation', 'marts', 36, count(*) FROM fct_reconciliation
    UNION ALL SELECT 'recon_export', 'marts', 25, count(*) FROM recon_export
) AS measured(relation, layer, width, row_count)
