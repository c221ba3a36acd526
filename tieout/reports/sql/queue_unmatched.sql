SELECT * FROM recon_export WHERE status = 'RED'
