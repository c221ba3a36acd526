SELECT feed, record_id, account_id, batch_id, record_date, category, amount FROM feed_records
