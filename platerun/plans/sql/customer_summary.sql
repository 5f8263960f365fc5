SELECT user_id, count(*) AS order_count, count(DISTINCT order_date) AS active_days,
       min(delivery_date) AS first_order_time, max(delivery_date) AS last_order_time,
       sum(price + charge)::DECIMAL(28, 4) AS total_paid,
       list(food_price ORDER BY food_price)[(count(*) + 1) // 2] AS median_food_price,
       first(food_category ORDER BY category_orders DESC, food_category) AS favourite_category
FROM (
    SELECT *, count(food_category) OVER (PARTITION BY user_id, food_category) AS category_orders
    FROM stored_orders
    WHERE user_id IS NOT NULL AND delivery_date IS NOT NULL
)
GROUP BY user_id
