SELECT *, message_count / sum(message_count) OVER (PARTITION BY arrival_hour) AS hour_share
FROM (
    SELECT date_trunc('hour', msg_time) AS arrival_hour,
           coalesce(reject_reason, 'accepted') AS outcome,
           count(*) AS message_count, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
    FROM decoded_messages
    GROUP BY ALL
)
