SELECT msg_partition, 'order-stream' AS group_id,
       max(msg_offset) FILTER (NOT is_pending) + 1 AS committed_offset,
       max(msg_offset) + 1 AS end_offset,
       end_offset - coalesce(committed_offset, min(msg_offset)) AS offset_lag,
       count(*) FILTER (is_pending) AS pending_count,
       min(msg_time) FILTER (is_pending) AS oldest_pending_time
FROM (
    SELECT *, bool_or(msg_time >= TIMESTAMP '2025-01-31')
                  OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS is_pending
    FROM order_messages
)
GROUP BY msg_partition
