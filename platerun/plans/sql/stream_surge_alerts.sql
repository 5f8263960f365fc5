SELECT *, coalesce(sum(order_count) OVER week_before, 0)::BIGINT AS prior_count
FROM (
    SELECT district, date_trunc('hour', delivery_date) AS hour_start,
           count(DISTINCT delivery_id) AS order_count
    FROM accepted_orders
    GROUP BY ALL
)
WINDOW week_before AS (PARTITION BY district, hour(hour_start) ORDER BY hour_start
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY order_count >= 5 AND 7 * order_count > 3 * prior_count
