WITH arrivals AS (
    SELECT account_id, batch_id, feed, min(generated_at) AS first_at
    FROM feed_records WHERE is_summary AND account_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, batch_id, count(*) AS summaries_seen, if(count(*) = 4, max(first_at), NULL) AS ready_at,
       computed_rc_difference, rc_check_passed
FROM arrivals LEFT JOIN rc_check USING (account_id, batch_id)
GROUP BY account_id, batch_id, computed_rc_difference, rc_check_passed
