SELECT name AS member_name, is_known, count(*) AS message_count,
       count(*) FILTER (occurrences > 1) AS repeated_count,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM message_members
GROUP BY ALL
