SELECT * FROM destination_totals
