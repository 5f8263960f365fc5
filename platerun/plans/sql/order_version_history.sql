WITH flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER in_order AS is_change
    FROM accepted_orders
    WINDOW in_order AS (PARTITION BY delivery_id ORDER BY arrival_no)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY delivery_id ORDER BY arrival_no)
                  AS version_no
    FROM flagged
), versions AS (
    SELECT delivery_id, version_no, min(msg_time) AS valid_from, count(*) AS message_count,
           arg_min(content, arrival_no) AS content
    FROM numbered
    GROUP BY ALL
)
SELECT delivery_id, version_no::INTEGER AS version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY delivery_id ORDER BY version_no) AS valid_to,
       message_count, content.*
FROM versions
