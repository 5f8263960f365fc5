SELECT floor((destination_lon + 180) / 360 * 2 ^ 14)::INTEGER AS tile_x,
       floor((1 - asinh(tan(radians(destination_lat))) / pi()) / 2 * 2 ^ 14)::INTEGER AS tile_y,
       count(*) AS order_count, sum(price)::DECIMAL(28, 4) AS total_food_price,
       max(delivery_date) AS newest_time,
       last(delivery_id ORDER BY delivery_date, delivery_id) AS newest_delivery_id
FROM first_orders
WHERE destination_lat <> 0 AND destination_lon <> 0
  AND abs(destination_lat) <= 85 AND abs(destination_lon) < 180
GROUP BY ALL
