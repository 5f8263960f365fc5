-- Each id's first accepted message.
SELECT * FROM accepted_orders QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY delivery_id)
