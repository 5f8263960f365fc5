SELECT msg_partition, msg_offset,
       month(order_date)::INTEGER AS month, lower(dayname(order_date)) AS day,
       (sum(charge) OVER so_far)::DECIMAL(28, 4) AS total_delivery_charge
FROM accepted_orders
WINDOW so_far AS (PARTITION BY month(order_date), dayname(order_date) ORDER BY arrival_no)
