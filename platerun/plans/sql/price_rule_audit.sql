SELECT delivery_id, food_price, delivery_distance, delivery_charge,
       delivery_charge - 500 * delivery_distance AS implied_base,
       food_price % 10 <> 0 OR food_price NOT BETWEEN 5000 AND 48000 AS bad_price,
       delivery_distance NOT BETWEEN 0.2 AND 3.0 AS bad_distance,
       delivery_charge % 10 <> 0 OR implied_base NOT BETWEEN 995 AND 5005 AS bad_charge
FROM stored_deliveries
WHERE bad_price OR bad_distance OR bad_charge
