SELECT feed, batch_id, count(*) AS stored_rows, count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM (SELECT DISTINCT ON (feed, record_id) * FROM feed_records)
GROUP BY feed, batch_id
