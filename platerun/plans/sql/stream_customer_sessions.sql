WITH flagged AS (
    SELECT *, delivery_date > lag(delivery_date) OVER in_order + INTERVAL 30 MINUTES AS after_gap
    FROM accepted_orders
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY delivery_date)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY delivery_date)
                  AS session_no
    FROM flagged
)
SELECT user_id, min(delivery_date) AS session_start, max(delivery_date) AS session_end,
       count(*) AS message_count, sum(price)::DECIMAL(28, 4) AS total_food_price
FROM numbered
GROUP BY user_id, session_no
