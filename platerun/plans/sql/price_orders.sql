SELECT delivery_id, unit_price, quantity, base_charge, delivery_distance, food_price,
       delivery_charge
FROM priced_requests
