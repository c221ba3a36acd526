SELECT account_id, batch_id, ledger AS check_name,
       coalesce(sum(original_amount), 0)::DECIMAL(22, 2) AS raw_detail_sum,
       coalesce(sum(adjusted_amount), 0)::DECIMAL(22, 2) AS adjusted_detail_sum,
       count(*) AS detail_rows,
       sum(is_duplicate::INT)::BIGINT AS duplicate_rows,
       sum(is_zeroed::INT)::BIGINT AS zeroed_rows,
       sum(if(is_zeroed, original_amount, 0))::DECIMAL(22, 2) AS zeroed_amount
FROM repaired_lines
GROUP BY account_id, batch_id, ledger
