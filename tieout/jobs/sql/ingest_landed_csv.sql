SELECT line_id, feed, outcome, record_id, account_id, batch_id, record_date, amount
FROM parsed_lines LEFT JOIN (
    SELECT line_id, fields[1] AS record_id, fields[if(has_cycle, 2, 1)] AS account_id,
           if(has_cycle, fields[3], NULL) AS batch_id,
           try_cast(date_text AS DATE) AS record_date, try_cast(amount_text AS DECIMAL(12, 2)) AS amount
    FROM parsed_lines WHERE outcome = 'accepted'
) USING (line_id)
