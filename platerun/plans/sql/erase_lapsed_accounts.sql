WITH entries AS (
    SELECT 'table' AS store, delivery_id, delivery_date, user_id, delivery_destination,
           lat, lon, food_price
    FROM stored_orders
    UNION ALL
    SELECT 'index', doc_id, delivery_date, user_id, delivery_destination, lat, lon, food_price
    FROM indexed_orders
), active AS (
    SELECT user_id FROM entries WHERE delivery_date >= TIMESTAMP '2024-08-01'
    UNION
    SELECT user_id FROM accepted_orders
), judged AS (
    SELECT entries.*,
           entries.user_id IS NOT NULL AND active.user_id IS NULL AS erased,
           regexp_extract_all(delivery_destination, '[^ ]+') AS words
    FROM entries LEFT JOIN active ON entries.user_id = active.user_id
)
SELECT store, delivery_id, erased,
       if(erased, NULL, user_id) AS user_id,
       CASE WHEN NOT erased THEN delivery_destination
            WHEN len(words) >= 2 THEN array_to_string(words[1:2], ' ') END AS delivery_destination,
       if(erased, 0, lat) AS lat,
       if(erased, 0, lon) AS lon,
       food_price
FROM judged
