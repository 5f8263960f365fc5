WITH areas AS (
    SELECT depth::INTEGER AS depth, words[1:depth] AS path, count(*) AS order_count,
           sum(price)::DECIMAL(28, 4) AS total_food_price,
           sum(charge)::DECIMAL(28, 4) AS total_delivery_charge
    FROM (SELECT *, unnest(range(least(len(words), 3) + 1)) AS depth FROM stored_orders)
    GROUP BY ALL
)
SELECT area.depth, coalesce(array_to_string(area.path, ' '), '') AS area, area.order_count,
       area.total_food_price, area.total_delivery_charge,
       area.order_count / parent.order_count AS share_of_parent
FROM areas AS area
LEFT JOIN areas AS parent ON parent.depth = area.depth - 1 AND parent.path = area.path[1:-2]
