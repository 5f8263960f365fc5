SELECT output_name, period_key, group_key,
       sum(total_food_price)::DECIMAL(28, 4) AS total_food_price,
       sum(total_delivery_charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM (SELECT * FROM stored_totals UNION ALL SELECT * FROM topic_totals)
GROUP BY ALL
