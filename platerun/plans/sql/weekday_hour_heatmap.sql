SELECT district, lower(dayname(order_date)) AS day, hour(delivery_date)::INTEGER AS hour_of_day,
       count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS district_share,
       avg(delivery_charge) AS mean_delivery_charge
FROM stored_orders
WHERE order_date IS NOT NULL AND district IS NOT NULL
GROUP BY district, day, hour_of_day
