SELECT number AS last_batch_number, printf('B%04d', number + 1) AS next_batch_id,
       DATE '2026-01-15' + (30 * number)::INT AS next_cycle_date
FROM (SELECT coalesce(max(batch_id[2:]::BIGINT), 0) AS number FROM remits)
