SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY abs(computed_rc_difference) DESC, account_id) AS place,
       account_id, status, computed_rc_difference,
       if(computed_rc_difference > 0, 'remit short (owed)', 'remit over') AS direction
FROM recon_export
WHERE abs(computed_rc_difference) > 0.01
QUALIFY place <= 12
