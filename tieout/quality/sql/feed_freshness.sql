WITH latest AS (
    SELECT feed, generated_at, count(*) AS stamped FROM feed_records GROUP BY feed, generated_at
    QUALIFY generated_at = max(generated_at) OVER (PARTITION BY feed)
)
SELECT feed, generated_at AS latest_generated_at, coalesce(stamped, 0) AS latest_rows,
       date_diff('second', generated_at, max(generated_at) OVER ()) AS seconds_behind
FROM feed_names LEFT JOIN latest USING (feed)
WHERE feed <> 'accounts'
