-- The orders as the stored documents hold them; unreadable members are null.
SELECT doc_id,
       body ->> 'deliveryDate' AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}')
            THEN TRY_CAST(date_text AS TIMESTAMP) END AS delivery_date,
       body ->> 'userId' AS user_id,
       body ->> 'foodCategory' AS food_category,
       TRY_CAST(body ->> 'foodPrice' AS DOUBLE) AS food_price,
       body ->> 'paymentMethod' AS payment_method,
       TRY_CAST(body ->> 'deliveryDistance' AS DOUBLE) AS delivery_distance,
       body ->> 'deliveryDestination' AS delivery_destination,
       TRY_CAST(body ->> '$.location.lat' AS DOUBLE) AS lat,
       TRY_CAST(body ->> '$.location.lon' AS DOUBLE) AS lon,
       TRY_CAST(body ->> 'deliveryCharge' AS DOUBLE) AS delivery_charge,
       coalesce(food_price, 0)::VARCHAR::DECIMAL(28, 4) AS price,
       coalesce(delivery_charge, 0)::VARCHAR::DECIMAL(28, 4) AS charge
FROM (SELECT doc_id, TRY_CAST(doc AS JSON) AS body FROM stored_documents)
