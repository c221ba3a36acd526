SELECT recon_id, status, notes FROM fct_reconciliation
