-- Every message with its typed order and the reason, if any, for which it is rejected.
WITH gathered AS (
    SELECT msg_partition, msg_offset,
           map(list(name), list(text)) AS m,
           bool_or(NOT is_known) AS has_unknown,
           bool_or(kind IN ('OBJECT', 'ARRAY')) AS has_nested,
           bool_or(is_numeric AND text <> '' AND NOT regexp_full_match(
               text,
               CASE WHEN name = 'deliveryCharge' AND kind = 'VARCHAR' THEN '-?(0|[1-9][0-9]*)'
                    ELSE '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?' END)) AS has_bad_number
    FROM message_members
    GROUP BY ALL
), typed AS (
    SELECT *,
           m['deliveryId'] AS delivery_id,
           m['userId'] AS user_id,
           m['foodCategory'] AS food_category,
           m['paymentMethod'] AS payment_method,
           m['deliveryDestination'] AS delivery_destination,
           coalesce(TRY_CAST(m['foodPrice'] AS DOUBLE), 0) AS food_price,
           coalesce(TRY_CAST(m['deliveryDistance'] AS DOUBLE), 0) AS delivery_distance,
           coalesce(TRY_CAST(m['destinationLat'] AS DOUBLE), 0) AS destination_lat,
           coalesce(TRY_CAST(m['destinationLon'] AS DOUBLE), 0) AS destination_lon,
           TRY_CAST(trunc(coalesce(TRY_CAST(m['deliveryCharge'] AS DOUBLE), 0)) AS INTEGER)
               AS delivery_charge,
           coalesce(m['deliveryDate'], '') AS written,
           regexp_extract(
               written,
               '^(\d{4}-\d\d-\d\d)(?:T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?'
                   || '(Z|([+-])(\d\d):?([0-5]\d))?)?$',
               ['date', 'time', 'fraction', 'zone', 'sign', 'hours', 'minutes']) AS iso
    FROM message_objects LEFT JOIN gathered USING (msg_partition, msg_offset)
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(written, '-?\d+') THEN 'epoch'
                WHEN iso.zone <> '' THEN 'offset'
                WHEN iso.time <> '' THEN 'utc'
                WHEN iso.date <> '' THEN 'date' END AS shape,
           coalesce(TRY_CAST(iso.hours AS INTEGER) * 60 + TRY_CAST(iso.minutes AS INTEGER), 0)
               * if(iso.sign = '-', -1, 1) AS offset_minutes,
           9 * 3600000 + CASE
               WHEN shape = 'epoch' THEN TRY_CAST(written AS BIGINT)::HUGEINT
               WHEN abs(offset_minutes) <= 18 * 60
               THEN epoch_ms(TRY_CAST(trim(iso.date || ' ' || iso.time) AS TIMESTAMP))
                    + rpad(iso.fraction, 3, '0')::INTEGER - offset_minutes * 60000 END AS local_ms,
           epoch_ms(CASE WHEN local_ms BETWEEN epoch_ms(TIMESTAMP '1900-01-01')
                                           AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
                         THEN local_ms END::BIGINT) AS delivery_date
    FROM typed
)
SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value,
       delivery_id, delivery_date, user_id, food_category, food_price, payment_method,
       delivery_distance, delivery_destination, destination_lat, destination_lon, delivery_charge,
       CASE WHEN written = '' THEN 'missing' WHEN delivery_date IS NULL THEN 'bad' ELSE shape END
           AS date_form,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN has_unknown THEN 'unknown_field'
            WHEN has_nested THEN 'bad_type'
            WHEN has_bad_number THEN 'bad_number'
            WHEN date_form = 'bad' THEN 'bad_date'
            WHEN date_form = 'missing' THEN 'missing_date'
            WHEN delivery_id IS NULL OR food_category IS NULL THEN 'null_key'
            WHEN len(regexp_extract_all(coalesce(delivery_destination, ''), '[^ ]+')) < 2
                THEN 'short_address'
            WHEN greatest(length(delivery_id), length(user_id), length(delivery_destination)) > 255
                 OR greatest(length(food_category), length(payment_method)) > 100 THEN 'too_long'
            WHEN greatest(abs(destination_lat), abs(destination_lon)) >= 1000
                 OR greatest(abs(food_price), abs(delivery_distance)) >= 1e14
                 OR delivery_charge IS NULL THEN 'out_of_range' END AS reject_reason
FROM timed
