SELECT order_date AS delivery_date, food_category, sum(price)::DECIMAL(28, 4) AS total_food_price
FROM accepted_orders
GROUP BY ALL
