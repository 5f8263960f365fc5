WITH calendar AS (
    SELECT district,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM stored_orders
    WHERE district IS NOT NULL
    GROUP BY district
), daily AS (
    SELECT district, order_date AS delivery_date, count(delivery_id) AS order_count,
           coalesce(sum(price), 0)::DECIMAL(28, 4) AS total_food_price
    FROM calendar LEFT JOIN stored_orders USING (district, order_date)
    GROUP BY ALL
)
SELECT *,
       (sum(total_food_price) OVER (by_date ROWS 6 PRECEDING))::DECIMAL(28, 4) AS week_food_price,
       coalesce(sum(total_food_price) OVER (by_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING),
                0)::DECIMAL(28, 4) AS prior_week_food_price,
       week_food_price::DOUBLE / nullif(prior_week_food_price, 0)::DOUBLE AS week_ratio
FROM daily
WINDOW by_date AS (PARTITION BY district ORDER BY delivery_date)
