SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY status DESC, account_id) AS line_number
FROM recon_export
