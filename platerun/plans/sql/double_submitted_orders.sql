SELECT delivery_id, lag(delivery_id) OVER basket AS previous_delivery_id, user_id, food_price,
       date_sub('millisecond', lag(delivery_date) OVER basket, delivery_date) AS gap_ms
FROM stored_deliveries
WHERE COLUMNS(['user_id', 'delivery_destination', 'food_category', 'delivery_date']) IS NOT NULL
WINDOW basket AS (PARTITION BY user_id, delivery_destination, food_category, food_price
                  ORDER BY delivery_date, delivery_id)
QUALIFY delivery_date <= lag(delivery_date) OVER basket + INTERVAL 120 SECONDS
