SELECT account_id, batch_id, bool_or(feed = 'remits') AS has_remit, bool_or(feed = 'cust_charges') AS has_cust_charge,
       bool_or(feed = 'adjustments') AS has_adjustments, bool_or(feed = 'export_rc') AS has_export,
       count(*) FILTER (NOT is_summary) AS detail_rows
FROM feed_records ANTI JOIN stated_units USING (account_id, batch_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
