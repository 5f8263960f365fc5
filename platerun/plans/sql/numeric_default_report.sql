SELECT wanted.msg_time::DATE AS arrival_date, name AS member_name,
       count(*) FILTER (kind IS NULL) AS absent_count,
       count(*) FILTER (kind = 'NULL') AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text <> '') AS given_count
FROM (
    SELECT msg_partition, msg_offset, msg_time,
           unnest(['foodPrice', 'deliveryDistance', 'destinationLat', 'destinationLon',
                   'deliveryCharge']) AS name
    FROM accepted_orders
) AS wanted
LEFT JOIN message_members USING (msg_partition, msg_offset, name)
GROUP BY ALL
