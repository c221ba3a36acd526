SELECT feed, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT coalesce(cents::VARCHAR, cell)) AS distinct_count,
       coalesce(sum(coalesce(cents, length(cell))), 0)::BIGINT AS total
FROM (
    SELECT 'accounts' AS feed, * FROM accounts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'remits', * FROM (SELECT COLUMNS(*)::VARCHAR FROM remits)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'utility_charges', * FROM (SELECT COLUMNS(*)::VARCHAR FROM utility_charges)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cust_charges', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cust_charges)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'adjustment_amts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM adjustment_amts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'adjustments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM adjustments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'export_rc', * FROM (SELECT COLUMNS(*)::VARCHAR FROM export_rc)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), LATERAL (
    SELECT if(regexp_matches(column_name, '_(amount|amt|difference)$'), try_cast(cell AS DECIMAL(12, 2)) * 100, NULL)
) AS money(cents)
GROUP BY feed, column_name
