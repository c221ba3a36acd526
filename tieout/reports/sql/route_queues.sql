SELECT queue, recon_id, batch_id, account_id, customer_name,
       row_number() OVER (PARTITION BY queue, batch_id ORDER BY status DESC, account_id) AS place,
       status, notes, sox_adjustment_note, approval_status
FROM (
    SELECT 'matched' AS queue, * FROM queue_matched
    UNION ALL SELECT 'unmatched', * FROM queue_unmatched
    UNION ALL SELECT 'manual_review', * FROM queue_manual_review
    UNION ALL SELECT 'approval', * FROM queue_approval
)
