SELECT this.batch_id, before.batch_id AS previous_batch_id, this.accounts - before.accounts AS accounts_delta,
       round(this.match_rate_pct - before.match_rate_pct, 1) AS match_rate_delta,
       this.green - before.green AS green_delta, this.red - before.red AS red_delta,
       this.manual_review - before.manual_review AS manual_review_delta,
       (this.open_rc - before.open_rc)::DECIMAL(22, 2) AS open_rc_delta
FROM cycle_kpis AS this ASOF LEFT JOIN cycle_kpis AS before ON this.batch_id > before.batch_id
