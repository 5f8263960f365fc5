SELECT delivery_id, requested_at, delivery_destination,
       TRY_CAST(y AS DOUBLE) AS destination_lat, TRY_CAST(x AS DOUBLE) AS destination_lon, lookup_id
FROM order_requests JOIN address_positions ON delivery_destination = query_address AND is_usable
