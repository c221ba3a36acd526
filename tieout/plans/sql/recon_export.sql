SELECT recon_id, account_id, customer_name, batch_id, remit_date, status, lower(status) AS status_color,
       payment_check_passed, charge_check_passed, adjustment_check_passed, rc_check_passed, needs_manual_review,
       remit_amount, payment_adjusted_sum, cust_charge_amount, charge_adjusted_sum,
       adjustments_amount, adjustment_adjusted_sum, computed_rc_difference, reported_rc_difference,
       total_zeroed_rows, total_zeroed_amount,
       if((status, notes) = ('GREEN', ''), 'clean pass — no intervention required', notes) AS notes,
       sox_adjustment_note, approval_status
FROM fct_reconciliation JOIN accounts USING (account_id)
