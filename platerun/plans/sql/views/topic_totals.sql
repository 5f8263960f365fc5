-- The topic's three totals tables as one listing.
SELECT 'pay_per_destination' AS output_name, delivery_date::VARCHAR AS period_key,
       delivery_destination AS group_key, total_food_price, total_delivery_charge
FROM destination_totals
UNION ALL
SELECT 'charge_per_day', month::VARCHAR, day, NULL, total_delivery_charge FROM weekday_totals
UNION ALL
SELECT 'pay_per_category', delivery_date::VARCHAR, food_category, total_food_price, NULL
FROM category_totals
