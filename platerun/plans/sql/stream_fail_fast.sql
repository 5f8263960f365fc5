WITH stops AS (
    SELECT msg_partition, min(msg_offset) AS stop_offset,
           arg_min(reject_reason, msg_offset) AS reject_reason
    FROM decoded_messages
    WHERE reject_reason IS NOT NULL
    GROUP BY ALL
)
SELECT msg_partition, stop_offset, reject_reason,
       count(*) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS clean_count,
       count(*) FILTER (msg_offset >= stop_offset) AS blocked_count,
       EXISTS (SELECT * FROM stops) AS run_failed
FROM order_messages LEFT JOIN stops USING (msg_partition)
GROUP BY msg_partition, stop_offset, reject_reason
