WITH centres AS (
    SELECT district,
           list(lat ORDER BY lat)[(count(*) + 1) // 2] AS centre_lat,
           list(lon ORDER BY lon)[(count(*) + 1) // 2] AS centre_lon
    FROM stored_orders
    WHERE is_located
    GROUP BY district
)
SELECT delivery_id, district,
       2 * 6371 * asin(sqrt(least(sin(radians(lat - centre_lat) / 2) ^ 2
                                  + abs(cos(radians(lat))) * cos(radians(centre_lat))
                                    * sin(radians(lon - centre_lon) / 2) ^ 2, 1))) AS distance_km
FROM stored_orders JOIN centres USING (district)
WHERE is_located AND distance_km > 5
