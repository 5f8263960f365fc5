SELECT msg_time::DATE AS archive_date, msg_partition, count(*) AS message_count,
       count(*) - count(msg_key) AS null_key_count,
       count(*) - count(msg_value) AS null_value_count,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(msg_time) AS last_time
FROM order_messages
GROUP BY ALL
