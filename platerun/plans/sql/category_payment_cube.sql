SELECT ['both', 'category', 'payment', 'total'][grouping(food_category, payment_method) + 1]
           AS grouped_by,
       food_category, payment_method, count(*) AS order_count,
       count(DISTINCT user_id) AS user_count,
       sum(price)::DECIMAL(28, 4) AS total_food_price,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM stored_orders
GROUP BY CUBE (food_category, payment_method)
HAVING count(*) > 0
