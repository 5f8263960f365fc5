WITH versions AS (
    SELECT delivery_id, order_date, food_category, price, 0 AS arrival_no, false AS in_increment
    FROM stored_orders
    UNION ALL
    SELECT delivery_id, order_date, food_category, price, arrival_no,
           msg_time >= TIMESTAMP '2025-01-30 15:00:00'
    FROM accepted_orders
), states AS (
    (SELECT DISTINCT ON (delivery_id) *, false AS is_new FROM versions WHERE NOT in_increment
     ORDER BY delivery_id, arrival_no DESC)
    UNION ALL
    (SELECT DISTINCT ON (delivery_id) *, true FROM versions ORDER BY delivery_id, arrival_no DESC)
)
SELECT order_date AS delivery_date, food_category,
       count(*) FILTER (NOT is_new) AS old_order_count,
       sum(if(is_new, 0, price))::DECIMAL(28, 4) AS old_food_price,
       count(*) FILTER (is_new) AS order_count,
       sum(if(is_new, price, 0))::DECIMAL(28, 4) AS total_food_price
FROM states
WHERE food_category IS NOT NULL AND order_date IN (
    SELECT order_date FROM states
    WHERE delivery_id IN (SELECT delivery_id FROM versions WHERE in_increment)
)
GROUP BY ALL
