-- Each id's last accepted message.
SELECT * FROM accepted_orders QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY delivery_id)
