SELECT delivery_destination,
       CASE WHEN delivery_destination IS NULL THEN 'no_address'
            WHEN delivery_destination NOT IN (SELECT query_address FROM geocode_lookups)
                THEN 'never_asked'
            WHEN delivery_destination NOT IN (
                SELECT query_address FROM geocode_lookups WHERE candidates IS NOT NULL
            ) THEN 'failed'
            WHEN is_usable IS NULL THEN 'no_match'
            ELSE 'bad_position' END AS miss_reason,
       count(*) AS request_count, min(requested_at) AS first_requested_at
FROM order_requests LEFT JOIN address_positions ON delivery_destination = query_address
WHERE is_usable IS NOT TRUE
GROUP BY delivery_destination, is_usable
