SELECT zoom, floor((lon + 180) / 360 * 2 ^ zoom)::INTEGER AS tile_x,
       floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ^ zoom)::INTEGER AS tile_y,
       count(*) AS order_count, sum(price)::DECIMAL(28, 4) AS total_food_price,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (SELECT *, unnest([8, 10, 12, 14, 16]) AS zoom FROM indexed_orders)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 85 AND abs(lon) < 180
GROUP BY ALL
