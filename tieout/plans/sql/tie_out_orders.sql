SELECT o_orderkey, stated.target_amount,
       coalesce(sum(original_amount), 0)::DECIMAL(22, 2) AS raw_detail_sum,
       coalesce(sum(adjusted_amount), 0)::DECIMAL(22, 2) AS adjusted_detail_sum,
       count(is_duplicate) AS detail_rows,
       count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(*) FILTER (is_zeroed) AS zeroed_rows,
       abs(adjusted_detail_sum - stated.target_amount) <= 0.01 AS check_passed,
       abs(adjusted_detail_sum - stated.target_amount)::DECIMAL(22, 2) AS residual_after_dedupe
FROM order_totals AS stated LEFT JOIN order_lines_zeroed USING (o_orderkey)
GROUP BY o_orderkey, stated.target_amount
