SELECT * REPLACE (enrolled_date::DATE AS enrolled_date) FROM accounts
