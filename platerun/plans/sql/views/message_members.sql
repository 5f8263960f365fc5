-- One row per message and member name, with the member's last value.
SELECT msg_partition, msg_offset, msg_time,
       member.key AS name,
       member.type AS kind,
       member.value ->> '$' AS text,
       count(*) OVER same_name AS occurrences,
       member.key IN ('deliveryId', 'deliveryDate', 'userId', 'foodCategory', 'foodPrice',
                      'paymentMethod', 'deliveryDistance', 'deliveryDestination',
                      'destinationLat', 'destinationLon', 'deliveryCharge') AS is_known,
       member.key IN ('foodPrice', 'deliveryDistance', 'destinationLat', 'destinationLon',
                      'deliveryCharge') AS is_numeric
FROM message_objects, json_each(body) AS member
WINDOW same_name AS (PARTITION BY msg_partition, msg_offset, member.key)
QUALIFY member.id = max(member.id) OVER same_name
