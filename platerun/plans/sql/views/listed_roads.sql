-- The distinct roads on the list of served addresses.
SELECT DISTINCT array_to_string(words[1:3], ' ') AS road
FROM (SELECT regexp_extract_all(road_address, '[^ ]+') AS words FROM service_addresses)
WHERE len(words) >= 3
