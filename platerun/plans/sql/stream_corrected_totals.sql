SELECT order_date AS delivery_date, district, count(*) AS order_count,
       sum(price)::DECIMAL(28, 4) AS total_food_price,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM last_orders
GROUP BY ALL
