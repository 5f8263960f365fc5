SELECT msg_partition, msg_offset, delivery_id, content.* FROM accepted_orders
