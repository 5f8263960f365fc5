WITH published AS (
    SELECT *, (requested_at + INTERVAL 9 HOURS)::DATE AS order_date,
           regexp_extract_all(delivery_destination, '[^ ]+') AS words
    FROM priced_requests JOIN address_positions ON delivery_destination = query_address
    WHERE is_usable
), counted AS (
    SELECT *, food_price::DECIMAL(28, 4) AS price, delivery_charge::DECIMAL(28, 4) AS charge
    FROM published
    WHERE year(order_date) BETWEEN 1900 AND 9999
      AND len(words) >= 2
      AND greatest(length(delivery_id), length(user_id), length(delivery_destination)) <= 255
      AND length(food_category) <= 100 AND coalesce(length(payment_method), 0) <= 100
      AND greatest(abs(TRY_CAST(y AS DOUBLE)), abs(TRY_CAST(x AS DOUBLE))) < 1000
      AND abs(food_price) < 1e14 AND abs(delivery_distance) < 1e14
      AND TRY_CAST(delivery_charge AS INTEGER) IS NOT NULL
)
SELECT 'pay_per_destination' AS output_name, order_date::VARCHAR AS period_key,
       array_to_string(words[1:2], ' ') AS group_key,
       sum(price)::DECIMAL(28, 4) AS total_food_price,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM counted GROUP BY ALL
UNION ALL
SELECT 'charge_per_day', month(order_date)::VARCHAR, lower(dayname(order_date)),
       NULL, sum(charge)::DECIMAL(28, 4)
FROM counted GROUP BY ALL
UNION ALL
SELECT 'pay_per_category', order_date::VARCHAR, food_category, sum(price)::DECIMAL(28, 4), NULL
FROM counted GROUP BY ALL
