SELECT order_date AS delivery_date, district AS delivery_destination,
       sum(price)::DECIMAL(28, 4) AS total_food_price,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM accepted_orders
GROUP BY ALL
