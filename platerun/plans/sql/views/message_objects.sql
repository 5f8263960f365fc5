-- Each message with the strict JSON object that its value starts with, or a null body.
-- DuckDB's parser also takes NaN, Infinity and trailing commas, so those are ruled out by pattern.
SELECT * EXCLUDE (candidate),
       CASE WHEN json_type(candidate) = 'OBJECT'
                 AND NOT regexp_matches(regexp_replace(candidate, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
            THEN candidate END AS body
FROM (
    SELECT * EXCLUDE (parts),
           list_filter([array_to_string(parts[1:n], '}') || '}' FOR n IN range(1, len(parts))],
                       lambda text: json_valid(text))[1] AS candidate
    FROM (SELECT *, string_split(msg_value, '}') AS parts FROM order_messages)
)
