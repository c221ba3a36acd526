SELECT batch_id, accounts, green, manual_review, open_rc, zeroed_rows,
       (SELECT count(*) FROM repaired_lines WHERE batch_id = cycle.batch_id) AS detail_rows,
       (SELECT coalesce(sum(failed_units), 0) FROM failed_checks WHERE batch_id = cycle.batch_id) AS check_failures,
       (SELECT count(*) FROM queue_approval WHERE batch_id = cycle.batch_id) AS approval_queue,
       (SELECT data_at FROM latest_cycle) AS data_at
FROM cycle_kpis AS cycle
