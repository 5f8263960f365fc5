SELECT * FROM topic_totals
