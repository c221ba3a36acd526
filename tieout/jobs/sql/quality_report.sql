WITH keyed AS (
    SELECT 'stg_' || feed AS relation, record_id, account_id FROM feed_records
    UNION ALL SELECT 'stg_accounts', account_id, account_id FROM stg_accounts
    UNION ALL SELECT 'dim_account', account_id, account_id FROM dim_account
    UNION ALL SELECT 'recon_export', recon_id, account_id FROM recon_export
    UNION ALL SELECT relation, record_id, account_id FROM fact_rows
), relations(relation, id_column) AS (VALUES
    ('stg_accounts', 'account_id'), ('stg_payments', 'payment_id'), ('stg_remits', 'remit_id'),
    ('stg_utility_charges', 'charge_id'), ('stg_cust_charges', 'cust_charge_id'),
    ('stg_adjustment_amts', 'adjustment_id'), ('stg_adjustments', 'adjustments_id'), ('stg_export_rc', 'export_id'),
    ('dim_account', 'account_id'), ('fct_payments', 'payment_id'), ('fct_utility_charges', 'charge_id'),
    ('fct_adjustments', 'adjustment_id'), ('fct_reconciliation', 'recon_id'), ('recon_export', 'recon_id')
), faults AS (
    SELECT relation, id_column, count(DISTINCT record_id) FILTER (copies > 1) AS repeated_ids,
           count(copies) - count(record_id) AS null_ids, count(copies) - count(account_id) AS null_accounts,
           count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM dim_account)) AS unknown_accounts
    FROM relations
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY relation, record_id) AS copies FROM keyed) USING (relation)
    GROUP BY relation, id_column
), counted(kind, relation, subject, violations) AS (
    SELECT 'unique', relation, id_column, repeated_ids FROM faults
    UNION ALL SELECT 'not_null', relation, id_column, null_ids FROM faults
    UNION ALL SELECT 'not_null', relation, 'account_id', null_accounts FROM faults
        WHERE relation LIKE 'fct%' OR relation IN ('stg_payments', 'stg_remits', 'stg_utility_charges')
    UNION ALL SELECT 'relationships', relation, 'account_id', unknown_accounts FROM faults WHERE relation LIKE 'fct%'
    UNION ALL SELECT 'not_null', 'fct_reconciliation', 'status', count(*) - count(status) FROM fct_reconciliation
    UNION ALL SELECT 'accepted_values', 'fct_reconciliation', 'status', count(DISTINCT status)
        FROM fct_reconciliation WHERE status NOT IN ('GREEN', 'RED')
    UNION ALL SELECT 'singular', 'several', 'check_only_duplicates_zeroed', count(*)
        FROM repaired_lines WHERE is_zeroed > is_duplicate OR nullif(adjusted_amount, 0) <> original_amount
    UNION ALL SELECT 'singular', 'several', 'check_reconciles_or_flags',
        (SELECT count(*) FROM recon_rollup WHERE check_passed AND residual_after_dedupe > 0.01)
        + (SELECT count(*) FROM fct_reconciliation SEMI JOIN failed_gaps USING (account_id, batch_id)
           WHERE NOT needs_manual_review)
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM counted
