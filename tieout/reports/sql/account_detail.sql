SELECT recon_id, ledger,
       row_number() OVER (PARTITION BY recon_id, ledger ORDER BY record_id, is_duplicate, is_zeroed DESC)
           AS line_number,
       record_id, record_date, category, original_amount, adjusted_amount, is_duplicate, is_zeroed
FROM fct_reconciliation JOIN repaired_lines USING (account_id, batch_id)
WHERE status = 'RED' OR total_zeroed_rows > 0
