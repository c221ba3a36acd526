SELECT recon_id, account_id, batch_id, CASE
           WHEN all_checks_passed THEN if(total_zeroed_rows = 0, 'clean', 'repaired')
           WHEN needs_manual_review THEN 'review'
           WHEN NOT (rc_check_passed OR needs_manual_review) THEN 'misreport'
           ELSE 'undetermined'
       END AS outcome
FROM fct_reconciliation
