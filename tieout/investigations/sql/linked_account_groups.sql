WITH RECURSIVE links AS (
    SELECT short_account_id AS a, over_account_id AS b FROM misposted_payments
    UNION
    SELECT over_account_id, short_account_id FROM misposted_payments
), reached(account_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = account_id WHERE b > origin
), members AS (
    SELECT account_id, min(origin) AS group_id FROM reached GROUP BY ALL
), totals AS (
    SELECT group_id, count(*) AS group_links, sum(amount)::DECIMAL(22, 2) AS group_amount
    FROM misposted_payments JOIN members ON account_id = over_account_id
    GROUP BY ALL
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_accounts, group_links, group_amount
FROM members JOIN totals USING (group_id)
