SELECT batch_id, account_id, customer_name, if(status = 'GREEN', '🟢 ', '🔴 ') || status AS status_display,
       ['❌', '✅'][COLUMNS('(.*)_check_passed')::INT + 1] AS '\1_mark',
       format('${:,.2f}', remit_amount::DOUBLE) AS remit,
       format('${:,.2f}', computed_rc_difference::DOUBLE) AS rc_computed,
       format('${:,.2f}', reported_rc_difference::DOUBLE) AS rc_reported,
       notes, sox_adjustment_note, approval_status
FROM recon_export
