-- The accepted messages, numbered in arrival order, with the derived values that plans group by.
-- Doubles become decimals by way of text, which is their shortest form.
SELECT *,
       row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS arrival_no,
       delivery_date::DATE AS order_date,
       array_to_string(regexp_extract_all(delivery_destination, '[^ ]+')[1:2], ' ') AS district,
       food_price::VARCHAR::DECIMAL(28, 4) AS price,
       delivery_charge::DECIMAL(28, 4) AS charge,
       struct_pack(delivery_date, user_id, food_category, food_price, payment_method,
                   delivery_distance, delivery_destination, destination_lat, destination_lon,
                   delivery_charge) AS content
FROM decoded_messages
WHERE reject_reason IS NULL
