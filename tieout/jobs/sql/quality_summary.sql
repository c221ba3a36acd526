SELECT count(*) AS total_rules, count(*) FILTER (status = 'PASS') AS passing, total_rules - passing AS failing
FROM quality_report
