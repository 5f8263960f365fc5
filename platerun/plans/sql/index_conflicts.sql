SELECT later.msg_partition, later.msg_offset, delivery_id,
       winner.msg_partition AS winner_partition, winner.msg_offset AS winner_offset,
       later.content IS NOT DISTINCT FROM winner.content AS same_content
FROM accepted_orders AS later JOIN first_orders AS winner USING (delivery_id)
WHERE later.arrival_no > winner.arrival_no
