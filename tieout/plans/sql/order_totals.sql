SELECT o_orderkey, if(isfinite(o_totalprice), o_totalprice, NULL)::VARCHAR::DECIMAL(22, 2) AS target_amount
FROM orders
