SELECT hour_start, count(doc_id) AS order_count,
       coalesce(sum(price), 0)::DECIMAL(28, 4) AS total_food_price,
       coalesce(sum(charge), 0)::DECIMAL(28, 4) AS total_delivery_charge
FROM (
    SELECT unnest(generate_series(date_trunc('hour', min(delivery_date)), max(delivery_date),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM indexed_orders
)
LEFT JOIN indexed_orders ON hour_start = date_trunc('hour', delivery_date)
GROUP BY ALL
