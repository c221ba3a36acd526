WITH failing AS (SELECT relation FROM quality_report WHERE status = 'FAIL')
SELECT relation AS mart, row_count, (SELECT count(*) FROM failing WHERE relation = built.relation) AS failing_rules,
       (SELECT count(*) FROM failing) AS run_failing_rules, NOT EXISTS (SELECT * FROM failing) AS published
FROM publish_layers AS built
WHERE layer = 'marts'
