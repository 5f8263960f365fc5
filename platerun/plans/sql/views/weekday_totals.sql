SELECT month(order_date)::INTEGER AS month, lower(dayname(order_date)) AS day,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM accepted_orders
GROUP BY ALL
