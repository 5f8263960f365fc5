WITH used AS (
    SELECT delivery_id, epoch_us(delivery_date) AS time, lat, lon
    FROM stored_orders WHERE is_located AND delivery_date IS NOT NULL
), partners AS (
    SELECT a.delivery_id, b.delivery_id AS partner_id, abs(a.time - b.time) AS gap,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                   * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
    FROM used AS a JOIN used AS b ON b.time BETWEEN a.time - 600000000 AND a.time + 600000000
    WHERE a.delivery_id <> b.delivery_id AND km <= 0.5
)
SELECT delivery_id,
       count(partner_id) AS partner_count,
       first(partner_id ORDER BY gap, partner_id) AS partner_id,
       min(gap) // 1000 AS gap_ms,
       first(km ORDER BY gap, partner_id) AS distance_km
FROM used LEFT JOIN partners USING (delivery_id)
GROUP BY delivery_id
