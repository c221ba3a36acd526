SELECT feed, account_id, batch_id, count(*) AS row_count, count(DISTINCT sent.record_id) AS distinct_ids,
       counted.record_id AS counted_id, counted.amount AS counted_amount,
       min(sent.amount) AS lowest_amount, max(sent.amount) AS highest_amount
FROM feed_records AS sent JOIN counted_summaries AS counted USING (feed, account_id, batch_id)
GROUP BY ALL
HAVING count(*) > 1
