SELECT account_id, batch_id,
       p.check_passed AS payment_check_passed, p.raw_detail_sum AS payment_raw_sum,
       p.adjusted_detail_sum AS payment_adjusted_sum, p.zeroed_rows AS payment_zeroed_rows,
       p.zeroed_amount AS payment_zeroed_amount, p.residual_after_dedupe AS payment_residual,
       c.check_passed AS charge_check_passed, c.raw_detail_sum AS charge_raw_sum,
       c.adjusted_detail_sum AS charge_adjusted_sum, c.zeroed_rows AS charge_zeroed_rows,
       c.zeroed_amount AS charge_zeroed_amount, c.residual_after_dedupe AS charge_residual,
       a.check_passed AS adjustment_check_passed, a.raw_detail_sum AS adjustment_raw_sum,
       a.adjusted_detail_sum AS adjustment_adjusted_sum, a.zeroed_rows AS adjustment_zeroed_rows,
       a.zeroed_amount AS adjustment_zeroed_amount, a.residual_after_dedupe AS adjustment_residual
FROM (SELECT DISTINCT account_id, batch_id FROM recon_rollup)
LEFT JOIN (SELECT * FROM recon_rollup WHERE check_name = 'payment') AS p USING (account_id, batch_id)
LEFT JOIN (SELECT * FROM recon_rollup WHERE check_name = 'charge') AS c USING (account_id, batch_id)
LEFT JOIN (SELECT * FROM recon_rollup WHERE check_name = 'adjustment') AS a USING (account_id, batch_id)
