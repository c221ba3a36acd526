WITH candidates AS (
    SELECT account_id, batch_id, ledger AS check_name,
           list({'cents': (abs(amount) * 100)::BIGINT, 'taken': 0::BIGINT} ORDER BY occurrence, record_id) AS queue
    FROM repaired_lines WHERE is_candidate GROUP BY ALL
), walked AS (
    SELECT *, list_reduce(
               list_prepend({'cents': (abs(raw_detail_sum - target_amount) * 100)::BIGINT, 'taken': 0::BIGINT}, queue),
               lambda rest, line: if(line.cents <= rest.cents,
                                     {'cents': rest.cents - line.cents, 'taken': rest.taken + 1}, rest)
           ) AS trial
    FROM failed_gaps LEFT JOIN candidates USING (account_id, batch_id, check_name)
)
SELECT account_id, batch_id, check_name, zeroed_rows, residual_after_dedupe, trial.taken AS trial_zeroed_rows,
       (trial.cents * 0.01)::DECIMAL(22, 2) AS trial_residual, trial.cents <= 1 AS trial_passed
FROM walked
