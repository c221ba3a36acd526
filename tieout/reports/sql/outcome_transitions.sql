SELECT from_outcome, outcome AS to_outcome, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_outcome) AS share
FROM (SELECT *, lag(outcome) OVER (PARTITION BY account_id ORDER BY batch_id) AS from_outcome FROM classify_outcome)
WHERE from_outcome IS NOT NULL
GROUP BY from_outcome, outcome
