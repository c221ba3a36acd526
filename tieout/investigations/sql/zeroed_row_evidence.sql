SELECT zeroed.ledger, zeroed.record_id, zeroed.account_id, zeroed.batch_id, zeroed.original_amount,
       kept.record_id AS kept_record_id, zeroed.record_id = kept.record_id AS same_id,
       zeroed.record_date IS NOT DISTINCT FROM kept.record_date AS same_date,
       zeroed.category IS NOT DISTINCT FROM kept.category AS same_category
FROM repaired_lines AS zeroed
JOIN repaired_lines AS kept
    ON zeroed.ledger = kept.ledger AND zeroed.batch_id = kept.batch_id AND zeroed.amount = kept.amount
    AND zeroed.account_id IS NOT DISTINCT FROM kept.account_id
WHERE zeroed.is_zeroed AND NOT kept.is_duplicate
