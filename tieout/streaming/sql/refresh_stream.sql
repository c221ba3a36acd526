SELECT * FROM fct_reconciliation
