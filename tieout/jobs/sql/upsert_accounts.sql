WITH landed AS (
    SELECT fields[1] AS account_id, fields[2] AS customer_name, fields[3] AS service_type, fields[4] AS city,
           fields[5] AS state, try_cast(fields[6] AS DATE) AS enrolled_date
    FROM parsed_lines
    WHERE feed = 'accounts' AND outcome = 'accepted'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1])
), changed AS (SELECT * FROM landed EXCEPT SELECT * FROM stg_accounts)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN stg_accounts USING (account_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN stg_accounts USING (account_id)
UNION ALL
SELECT *, 'unchanged' FROM stg_accounts ANTI JOIN changed USING (account_id)
