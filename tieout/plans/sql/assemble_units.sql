SELECT concat(account_id, '|', batch_id) AS recon_id, * EXCLUDE (computed_rc_difference)
FROM stated_units JOIN pivot_checks USING (account_id, batch_id)
