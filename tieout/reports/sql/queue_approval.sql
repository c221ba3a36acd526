SELECT * FROM recon_export WHERE total_zeroed_rows > 0
