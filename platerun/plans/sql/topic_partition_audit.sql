SELECT msg_partition, count(*) AS message_count,
       count(*) / (SELECT count(*) FROM order_messages) AS message_share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
       coalesce(max(gap), 0) AS largest_gap,
       count(*) FILTER (msg_key IS NULL) AS null_key_count,
       count(*) FILTER (reject_reason IS NULL AND msg_key <> delivery_id) AS wrong_key_count
FROM (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                  AS gap
    FROM decoded_messages
)
GROUP BY msg_partition
