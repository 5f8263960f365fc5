SELECT * FROM stored_totals
