SELECT *, (adjusted_detail_sum - target_amount)::DECIMAL(22, 2) AS gap FROM recon_rollup WHERE NOT check_passed
