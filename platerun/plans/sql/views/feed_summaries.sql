-- The rows and sums of the main job's outputs over the stored history, after each of six feeds.
WITH feeds AS (
    SELECT n::INTEGER AS feed_no,
           if(n < 5, TIMESTAMP '2025-01-27' + INTERVAL (n) DAY, TIMESTAMP 'infinity') AS until
    FROM range(6) AS numbers(n)
), outputs(output_name) AS (
    VALUES ('delivery_information'), ('delivery_index'), ('pay_per_destination'),
           ('charge_per_day'), ('pay_per_category'), ('rejects')
), seen AS (
    SELECT feed_no, arrival_no, delivery_id, order_date, district, food_category, price, charge
    FROM accepted_orders JOIN feeds ON msg_time < until
), counted AS (
    SELECT * FROM seen
    UNION ALL
    SELECT feed_no, 0, delivery_id, order_date, district, food_category, price, charge
    FROM stored_orders, feeds
), offered AS (
    SELECT feed_no, arrival_no, delivery_id, price, charge FROM seen
    UNION ALL
    SELECT feed_no, 0, doc_id, price, charge FROM indexed_orders, feeds
), written(feed_no, output_name, price, charge) AS (
    SELECT feed_no, 'delivery_information', arg_max(price, arrival_no), arg_max(charge, arrival_no)
    FROM counted GROUP BY feed_no, delivery_id
    UNION ALL
    SELECT feed_no, 'delivery_index', arg_min(price, arrival_no), arg_min(charge, arrival_no)
    FROM offered GROUP BY feed_no, delivery_id
    UNION ALL
    SELECT feed_no, 'pay_per_destination', sum(price), sum(charge)
    FROM counted WHERE order_date IS NOT NULL AND district IS NOT NULL
    GROUP BY feed_no, order_date, district
    UNION ALL
    SELECT feed_no, 'charge_per_day', NULL, sum(charge)
    FROM counted WHERE order_date IS NOT NULL
    GROUP BY feed_no, month(order_date), dayname(order_date)
    UNION ALL
    SELECT feed_no, 'pay_per_category', sum(price), NULL
    FROM counted WHERE order_date IS NOT NULL AND food_category IS NOT NULL
    GROUP BY feed_no, order_date, food_category
    UNION ALL
    SELECT feed_no, 'rejects', NULL, NULL
    FROM decoded_messages JOIN feeds ON msg_time < until WHERE reject_reason IS NOT NULL
)
SELECT feed_no, output_name, count(written.feed_no) AS row_count,
       sum(price)::DECIMAL(28, 4) AS total_food_price,
       sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
FROM (SELECT feed_no, output_name FROM feeds, outputs) LEFT JOIN written USING (feed_no, output_name)
GROUP BY ALL
