SELECT msg_partition, msg_offset, order_date AS delivery_date, district AS delivery_destination,
       (sum(price) OVER so_far)::DECIMAL(28, 4) AS total_food_price,
       (sum(charge) OVER so_far)::DECIMAL(28, 4) AS total_delivery_charge
FROM accepted_orders
WINDOW so_far AS (PARTITION BY order_date, district ORDER BY arrival_no)
