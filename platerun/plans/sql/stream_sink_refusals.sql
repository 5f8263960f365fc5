SELECT msg_partition, msg_offset, delivery_id,
       CASE WHEN is_refused THEN 'refused'
            WHEN arrival_no = min(arrival_no) OVER (PARTITION BY delivery_id, is_refused)
                THEN 'created'
            ELSE 'conflict' END AS outcome
FROM (
    SELECT *, abs(destination_lat) > 90 OR abs(destination_lon) > 180 AS is_refused
    FROM accepted_orders
)
