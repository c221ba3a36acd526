SELECT recon_id, total_zeroed_rows, total_zeroed_amount, sox_adjustment_note, approval_status
FROM fct_reconciliation
