WITH decisions AS (
    SELECT DISTINCT ON (account_id, batch_id) * REPLACE (make_timestamp(epoch_us(decided_at)) AS decided_at)
    FROM approvals
    WHERE decision IN ('APPROVED', 'REJECTED') AND approver IS NOT NULL AND decided_at IS NOT NULL
    ORDER BY decided_at DESC, approval_id DESC
), arrivals AS (SELECT account_id, batch_id, max(generated_at) AS data_at FROM feed_records GROUP BY ALL)
SELECT recon_id, batch_id, total_zeroed_amount, data_at,
       if(decided_at < data_at, 'STALE', coalesce(decision, approval_status)) AS approval_status,
       approval_id, approver, decided_at
FROM fct_reconciliation JOIN arrivals USING (account_id, batch_id) LEFT JOIN decisions USING (account_id, batch_id)
WHERE total_zeroed_rows > 0
