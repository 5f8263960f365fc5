-- The order table that the topic alone produces.
SELECT delivery_id, delivery_date, user_id, food_category, food_price, payment_method,
       delivery_distance, delivery_destination,
       destination_lat::VARCHAR::DECIMAL(17, 14) AS destination_lat,
       destination_lon::VARCHAR::DECIMAL(17, 14) AS destination_lon,
       delivery_charge
FROM last_orders
