-- The stored orders' three totals tables as one listing.
SELECT * FROM (
    SELECT 'pay_per_destination' AS output_name, order_date::VARCHAR AS period_key,
           district AS group_key,
           sum(price)::DECIMAL(28, 4) AS total_food_price,
           sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
    FROM stored_orders GROUP BY ALL
    UNION ALL
    SELECT 'charge_per_day', month(order_date)::VARCHAR, lower(dayname(order_date)),
           NULL, sum(charge)::DECIMAL(28, 4)
    FROM stored_orders GROUP BY ALL
    UNION ALL
    SELECT 'pay_per_category', order_date::VARCHAR, food_category, sum(price)::DECIMAL(28, 4), NULL
    FROM stored_orders GROUP BY ALL
)
WHERE period_key IS NOT NULL AND group_key IS NOT NULL
