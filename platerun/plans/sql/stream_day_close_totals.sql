SELECT order_date AS delivery_date, food_category,
       count(*) FILTER (on_time) AS on_time_count,
       sum(if(on_time, price, 0))::DECIMAL(28, 4) AS on_time_food_price,
       count(*) FILTER (NOT on_time) AS late_count,
       sum(if(on_time, 0, price))::DECIMAL(28, 4) AS late_food_price
FROM (
    SELECT *, msg_time + INTERVAL 9 HOURS < order_date + INTERVAL 26 HOURS AS on_time
    FROM accepted_orders
)
GROUP BY ALL
