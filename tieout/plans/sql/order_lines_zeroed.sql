WITH priced AS (
    SELECT l_orderkey AS o_orderkey, l_linenumber::BIGINT AS l_linenumber,
           if(isfinite(l_extendedprice), l_extendedprice, NULL)::VARCHAR::DECIMAL(22, 2) AS price
    FROM lineitem
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY o_orderkey, price ORDER BY l_linenumber NULLS LAST) AS occurrence,
           (sum(price) OVER (PARTITION BY o_orderkey))::DECIMAL(22, 2) AS raw_detail_sum,
           (raw_detail_sum - coalesce(target_amount, 0))::DECIMAL(22, 2) AS excess_amount
    FROM priced LEFT JOIN order_totals USING (o_orderkey)
), decided AS (
    SELECT *, is_candidate AND abs(excess_amount) >= sum(abs(price)) OVER (
               PARTITION BY o_orderkey, is_candidate ORDER BY occurrence, l_linenumber NULLS LAST, price
           ) AS is_zeroed
    FROM (SELECT *, (occurrence > 1 AND sign(price) * sign(excess_amount) = 1) IS TRUE AS is_candidate FROM numbered)
)
SELECT o_orderkey, l_linenumber, price AS original_amount, occurrence > 1 AS is_duplicate, is_zeroed,
       if(is_zeroed, 0, price)::DECIMAL(22, 2) AS adjusted_amount, target_amount, raw_detail_sum, excess_amount
FROM decided
