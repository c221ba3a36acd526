SELECT ledger, coalesce(category, '(none)') AS category, count(*) AS detail_rows,
       count(*) FILTER (is_duplicate) AS duplicate_rows, count(*) FILTER (is_zeroed) AS zeroed_rows,
       coalesce(sum(original_amount) FILTER (is_zeroed), 0)::DECIMAL(22, 2) AS zeroed_amount,
       zeroed_rows / detail_rows AS zeroed_share
FROM repaired_lines
GROUP BY 1, 2
