SELECT order_date AS delivery_date, count(*) AS message_count,
       count(*) FILTER (is_final) AS order_count,
       sum(price)::DECIMAL(28, 4) AS counted_food_price,
       sum(if(is_final, price, 0))::DECIMAL(28, 4) AS final_food_price,
       sum(if(is_final, 0, price))::DECIMAL(28, 4) AS excess_food_price,
       sum(charge)::DECIMAL(28, 4) AS counted_delivery_charge,
       sum(if(is_final, charge, 0))::DECIMAL(28, 4) AS final_delivery_charge
FROM (
    SELECT *, arrival_no IN (SELECT arrival_no FROM last_orders) AS is_final FROM accepted_orders
)
GROUP BY ALL
