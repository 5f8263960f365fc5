WITH amounts(output_name, msg_partition, msg_offset, arrival_no, period_key, group_key, price, charge)
AS (
    SELECT 'pay_per_destination', msg_partition, msg_offset, arrival_no,
           order_date::VARCHAR, district, price, charge
    FROM accepted_orders
    UNION ALL
    SELECT 'charge_per_day', msg_partition, msg_offset, arrival_no,
           month(order_date)::VARCHAR, lower(dayname(order_date)), NULL, charge
    FROM accepted_orders
    UNION ALL
    SELECT 'pay_per_category', msg_partition, msg_offset, arrival_no,
           order_date::VARCHAR, food_category, price, NULL
    FROM accepted_orders
)
SELECT output_name, msg_partition, msg_offset, period_key, group_key,
       (sum(price) OVER so_far)::DECIMAL(28, 4) AS total_food_price,
       (sum(charge) OVER so_far)::DECIMAL(28, 4) AS total_delivery_charge
FROM amounts
WINDOW so_far AS (PARTITION BY output_name, period_key, group_key ORDER BY arrival_no)
