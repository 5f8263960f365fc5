SELECT month_start, district,
       row_number() OVER (PARTITION BY month_start, district
                          ORDER BY total_food_price DESC, food_category)::INTEGER AS sales_rank,
       food_category, order_count, total_food_price
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, district, food_category,
           count(*) AS order_count, sum(price)::DECIMAL(28, 4) AS total_food_price
    FROM stored_orders
    WHERE order_date IS NOT NULL AND district IS NOT NULL AND food_category IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 3
