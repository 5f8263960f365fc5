WITH centres AS (
    SELECT road,
           list(destination_lat ORDER BY destination_lat)[(count(*) + 1) // 2] AS centre_lat,
           list(destination_lon ORDER BY destination_lon)[(count(*) + 1) // 2] AS centre_lon
    FROM stored_orders SEMI JOIN listed_roads USING (road)
    WHERE is_located
    GROUP BY road
)
SELECT road, centre_lat, centre_lon,
       count(*) FILTER (km <= 0.5) AS within_500m,
       count(*) FILTER (km <= 1) AS within_1km,
       count(*) FILTER (km <= 3) AS within_3km
FROM (
    SELECT centres.*,
           2 * 6371 * asin(sqrt(sin(radians(lat - centre_lat) / 2) ^ 2
                                + cos(radians(lat)) * cos(radians(centre_lat))
                                  * sin(radians(lon - centre_lon) / 2) ^ 2)) AS km
    FROM centres JOIN stored_orders ON is_located
)
GROUP BY ALL
