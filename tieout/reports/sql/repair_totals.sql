SELECT recon_id, COLUMNS('_zeroed_') FROM fct_reconciliation
