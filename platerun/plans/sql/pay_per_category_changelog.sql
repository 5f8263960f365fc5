SELECT msg_partition, msg_offset, order_date AS delivery_date, food_category,
       (sum(price) OVER so_far)::DECIMAL(28, 4) AS total_food_price
FROM accepted_orders
WINDOW so_far AS (PARTITION BY order_date, food_category ORDER BY arrival_no)
