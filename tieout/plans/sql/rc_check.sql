SELECT * EXCLUDE (remit_date),
       computed_rc_difference - reported_rc_difference BETWEEN -0.01 AND 0.01 AS rc_check_passed
FROM stated_units
