SELECT * EXCLUDE (line_number) FROM export_cycle_csv ORDER BY batch_id, line_number
