WITH runs AS (
    SELECT *, max(batch_id) OVER (PARTITION BY account_id) AS newest,
           row_number() OVER (PARTITION BY account_id ORDER BY batch_id)
           - row_number() OVER (PARTITION BY account_id, status ORDER BY batch_id) AS run
    FROM fct_reconciliation
)
SELECT account_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS red_cycles,
       count(*) FILTER (needs_manual_review) AS review_cycles, max(batch_id) = newest AS is_ongoing
FROM runs
WHERE status = 'RED'
GROUP BY account_id, run, newest
HAVING count(*) > 1
