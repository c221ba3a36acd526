WITH decided AS (
    SELECT verdict.* EXCLUDE (approval_status), queue.approval_status,
           abs(payment_raw_sum - remit_amount) <= 0.01 AND abs(charge_raw_sum - cust_charge_amount) <= 0.01
               AND abs(adjustment_raw_sum - adjustments_amount) <= 0.01 AS raw_ties
    FROM fct_reconciliation AS verdict LEFT JOIN merge_approvals AS queue USING (recon_id)
)
SELECT recon_id, batch_id, approval_status, status AS previous_status,
       if(approval_status = 'REJECTED', if(raw_ties AND rc_check_passed, 'GREEN', 'RED'), status) AS status,
       if(approval_status = 'REJECTED', NOT raw_ties, needs_manual_review) AS needs_manual_review,
       if(approval_status = 'APPROVED', total_zeroed_rows, 0) AS posted_rows,
       if(approval_status = 'APPROVED', -total_zeroed_amount, 0)::DECIMAL(22, 2) AS posted_amount
FROM decided
