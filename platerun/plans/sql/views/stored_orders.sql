-- The stored orders with the derived values that plans group by.
SELECT *,
       delivery_date::DATE AS order_date,
       regexp_extract_all(coalesce(delivery_destination, ''), '[^ ]+') AS words,
       CASE WHEN len(words) >= 2 THEN array_to_string(words[1:2], ' ') END AS district,
       CASE WHEN len(words) >= 3 THEN array_to_string(words[1:3], ' ') END AS road,
       food_price::VARCHAR::DECIMAL(28, 4) AS price,
       delivery_charge::DECIMAL(28, 4) AS charge,
       destination_lat::VARCHAR::DOUBLE AS lat,
       destination_lon::VARCHAR::DOUBLE AS lon,
       destination_lat <> 0 AND destination_lon <> 0
           AND abs(destination_lat) <= 85 AND abs(destination_lon) < 180 AS is_located
FROM stored_deliveries
