SELECT * FROM recon_export WHERE needs_manual_review
