SELECT recon_id, COLUMNS('_passed$'), status, needs_manual_review FROM fct_reconciliation
