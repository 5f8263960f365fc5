-- Both amounts go to the nearest ten, a tie to the even one.
SELECT * EXCLUDE (product, fee),
       (sign(product) * 10 * (abs(product) // 10 + (abs(product) % 10 > 5
                                                    OR abs(product) % 20 = 15)::INTEGER))::BIGINT
           AS food_price,
       CASE WHEN isfinite(fee)
            THEN sign(fee) * (abs(fee) - abs(fee) % 10
                              + if(abs(fee) % 10 > 5 OR abs(fee) % 20 = 15, 10, 0)) END
           AS delivery_charge
FROM (
    SELECT *, unit_price::BIGINT * quantity AS product, base_charge + 500 * delivery_distance AS fee
    FROM order_requests
)
