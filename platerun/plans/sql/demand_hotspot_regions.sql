WITH RECURSIVE busy AS (
    SELECT floor(200 * destination_lat::DECIMAL(28, 14))::INTEGER AS cell_y,
           floor(200 * destination_lon::DECIMAL(28, 14))::INTEGER AS cell_x,
           count(*) AS order_count
    FROM stored_orders
    WHERE is_located
    GROUP BY cell_y, cell_x
    QUALIFY order_count >= avg(order_count) OVER ()
), reach(cell_y, cell_x, y, x, orders) AS (
    SELECT cell_y, cell_x, cell_y, cell_x, order_count FROM busy
    UNION
    SELECT reach.cell_y, reach.cell_x, busy.cell_y, busy.cell_x, order_count
    FROM reach JOIN busy ON busy.cell_y BETWEEN y - 1 AND y + 1 AND abs(busy.cell_x - x) <= 1
)
SELECT cell_y, cell_x, order_count,
       min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, sum(orders)::BIGINT AS region_orders
FROM busy JOIN reach USING (cell_y, cell_x)
GROUP BY ALL
