-- The rows and sums of the main job's outputs: in run 1 before December 2024, in run 2 in all.
WITH runs(run_no, until) AS (
    VALUES (1, TIMESTAMP '2024-12-01'), (2, TIMESTAMP 'infinity')
), outputs(output_name) AS (
    VALUES ('delivery_information'), ('delivery_index'), ('pay_per_destination'),
           ('charge_per_day'), ('pay_per_category'), ('rejects')
), seen AS (
    SELECT * FROM accepted_orders JOIN runs ON msg_time < until
), written(run_no, output_name, price, charge) AS (
    SELECT run_no, 'delivery_information', arg_max(price, arrival_no), arg_max(charge, arrival_no)
    FROM seen GROUP BY run_no, delivery_id
    UNION ALL
    SELECT run_no, 'delivery_index', arg_min(price, arrival_no), arg_min(charge, arrival_no)
    FROM seen GROUP BY run_no, delivery_id
    UNION ALL
    SELECT run_no, 'pay_per_destination', sum(price), sum(charge)
    FROM seen GROUP BY run_no, order_date, district
    UNION ALL
    SELECT run_no, 'charge_per_day', NULL, sum(charge)
    FROM seen GROUP BY run_no, month(order_date), dayname(order_date)
    UNION ALL
    SELECT run_no, 'pay_per_category', sum(price), NULL
    FROM seen GROUP BY run_no, order_date, food_category
    UNION ALL
    SELECT run_no, 'rejects', NULL, NULL
    FROM decoded_messages JOIN runs ON msg_time < until WHERE reject_reason IS NOT NULL
)
SELECT run_no, output_name, count(written.run_no) AS row_count,
       sum(price)::DECIMAL(28, 4) AS total_food_price,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM (SELECT run_no, output_name FROM runs, outputs) LEFT JOIN written USING (run_no, output_name)
GROUP BY ALL
