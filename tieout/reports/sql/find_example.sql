SELECT DISTINCT ON (outcome) outcome, verdict.*
FROM fct_reconciliation AS verdict JOIN classify_outcome USING (recon_id)
WHERE outcome <> 'undetermined'
ORDER BY verdict.batch_id DESC, verdict.account_id
