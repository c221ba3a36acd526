SELECT batch_id, check_name, count(*) FILTER (NOT passed) AS failed_units,
       count(*) FILTER (passed IS NULL) AS undecided_units
FROM recon_export JOIN check_breakdown USING (recon_id)
GROUP BY ALL
