-- Each looked-up address that has an answer, with that answer's best candidate.
SELECT query_address, lookup_id, candidates[1].y AS y, candidates[1].x AS x,
       coalesce(regexp_full_match(y, '-?\d+(\.\d+)?') AND regexp_full_match(x, '-?\d+(\.\d+)?'),
                false) AS is_usable
FROM geocode_lookups
WHERE len(candidates) > 0
QUALIFY row_number() OVER (PARTITION BY query_address ORDER BY fetched_at DESC, lookup_id DESC) = 1
