WITH arrived AS (
    SELECT delivery_id, delivery_date, user_id, food_category, food_price, payment_method,
           delivery_distance, delivery_destination,
           destination_lat::VARCHAR::DECIMAL(17, 14) AS destination_lat,
           destination_lon::VARCHAR::DECIMAL(17, 14) AS destination_lon,
           delivery_charge
    FROM accepted_orders
    WHERE msg_time < TIMESTAMP '2024-12-01'
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY delivery_id)
)
SELECT * FROM arrived
UNION ALL
SELECT * FROM stored_deliveries ANTI JOIN arrived USING (delivery_id)
