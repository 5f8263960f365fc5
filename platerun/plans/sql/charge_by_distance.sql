SELECT distance_band, len(charges) AS order_count, list_avg(charges) AS mean_charge,
       charges[(50 * order_count + 99) // 100] AS p50_charge,
       charges[(90 * order_count + 99) // 100] AS p90_charge,
       charges[(99 * order_count + 99) // 100] AS p99_charge
FROM (
    SELECT least(floor(2 * delivery_distance), 6)::INTEGER AS distance_band,
           list(delivery_charge ORDER BY delivery_charge) AS charges
    FROM stored_deliveries
    WHERE delivery_distance > 0 AND delivery_charge > 0
    GROUP BY ALL
)
