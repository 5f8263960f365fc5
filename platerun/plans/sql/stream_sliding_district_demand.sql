SELECT time_bucket(INTERVAL 15 MINUTES, delivery_date) - to_minutes(earlier) AS window_start,
       district, count(*) AS message_count, sum(price)::DECIMAL(28, 4) AS total_food_price
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM accepted_orders)
GROUP BY ALL
