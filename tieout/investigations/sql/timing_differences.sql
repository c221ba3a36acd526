SELECT account_id, check_name, batch_id, lead(batch_id) OVER cycles AS next_batch_id,
       (adjusted_detail_sum - target_amount)::DECIMAL(22, 2) AS gap
FROM recon_rollup
WINDOW cycles AS (PARTITION BY account_id, check_name ORDER BY batch_id)
QUALIFY NOT check_passed AND NOT lead(check_passed) OVER cycles
    AND gap + lead(adjusted_detail_sum - target_amount) OVER cycles = 0
