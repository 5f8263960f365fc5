SELECT * FROM weekday_totals
