WITH layouts(feed, header, date_field, amount_field) AS (VALUES
    ('accounts', 'account_id,customer_name,service_type,city,state,enrolled_date', 6, NULL),
    ('payments', 'payment_id,account_id,batch_id,payment_date,payment_method,payment_amount,generated_at', 4, 6),
    ('remits', 'remit_id,account_id,batch_id,remit_date,remit_amount,generated_at', 4, 5),
    ('utility_charges', 'charge_id,account_id,batch_id,charge_date,charge_type,charge_amount,generated_at', 4, 6),
    ('cust_charges', 'cust_charge_id,account_id,batch_id,cust_charge_amount,generated_at', NULL, 4),
    ('adjustment_amts', 'adjustment_id,account_id,batch_id,adj_date,reason_code,adjustment_amt,generated_at', 4, 6),
    ('adjustments', 'adjustments_id,account_id,batch_id,adjustments_amount,generated_at', NULL, 4),
    ('export_rc', 'export_id,account_id,batch_id,export_date,reported_rc_difference,generated_at', 4, 5)
), split AS (
    SELECT *, feed <> 'accounts' AS has_cycle,
           [nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
            FOR text IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM landing_lines LEFT JOIN layouts USING (feed)
)
SELECT line_id, feed, fields, has_cycle, fields[date_field] AS date_text, fields[amount_field] AS amount_text, CASE
    WHEN coalesce(line_text, '') IN ('', header) THEN 'skipped'
    WHEN header IS NULL OR len(fields) <> len(string_split(header, ','))
        OR NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'bad_shape'
    WHEN fields[1] IS NULL OR (has_cycle AND (fields[3] IS NULL OR fields[-1] IS NULL)) THEN 'missing_key'
    WHEN date_text IS DISTINCT FROM strftime(try_strptime(date_text, '%Y-%m-%d'), '%Y-%m-%d')
        OR (has_cycle AND fields[-1] IS DISTINCT FROM
            strftime(try_strptime(fields[-1], '%Y-%m-%dT%H:%M:%S+00:00'), '%Y-%m-%dT%H:%M:%S+00:00')) THEN 'bad_date'
    WHEN NOT regexp_full_match(amount_text, '-?[0-9]{1,10}([.][0-9]{1,2})?') THEN 'bad_amount'
    ELSE 'accepted'
END AS outcome
FROM split
