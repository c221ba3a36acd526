SELECT account_id, batch_id, target_amount, raw_detail_sum, adjusted_detail_sum, detail_rows, zeroed_rows,
       check_passed, residual_after_dedupe
FROM recon_rollup
WHERE check_name = 'payment'
