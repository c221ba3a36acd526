SELECT * FROM recon_export WHERE status = 'GREEN'
