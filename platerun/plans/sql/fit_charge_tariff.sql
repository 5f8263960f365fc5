SELECT district, count(*) AS order_count, any_value(base) AS base_fee,
       any_value(rate) AS rate_per_km,
       sqrt(avg((delivery_charge - base - rate * delivery_distance) ^ 2)) AS rmse
FROM (
    SELECT *,
           regr_intercept(delivery_charge, delivery_distance) OVER (PARTITION BY district) AS base,
           regr_slope(delivery_charge, delivery_distance) OVER (PARTITION BY district) AS rate
    FROM stored_orders
    WHERE district IS NOT NULL AND delivery_charge > 0 AND delivery_distance BETWEEN 0.2 AND 3.0
)
GROUP BY district
HAVING count(*) >= 30 AND count(DISTINCT delivery_distance) > 1
