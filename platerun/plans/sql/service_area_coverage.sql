SELECT road,
       CASE WHEN count(listed_roads.road) = 0 THEN 'unlisted'
            WHEN count(delivery_id) = 0 THEN 'idle'
            ELSE 'served' END AS coverage,
       count(delivery_id) AS order_count,
       coalesce(sum(price), 0)::DECIMAL(28, 4) AS total_food_price,
       max(delivery_date) AS last_order_time
FROM stored_orders FULL JOIN listed_roads USING (road)
WHERE road IS NOT NULL
GROUP BY road
