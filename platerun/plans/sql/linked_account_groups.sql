WITH RECURSIVE ties AS (
    SELECT user_id, delivery_destination AS address
    FROM stored_orders
    WHERE user_id NOT IN ('', 'guest') AND len(words) >= 4
    GROUP BY ALL
    HAVING count(*) >= 2
), reach(user_id, origin) AS (
    SELECT min(user_id), min(user_id) FROM ties GROUP BY address
    UNION
    SELECT other.user_id, origin
    FROM reach JOIN ties USING (user_id) JOIN ties AS other USING (address)
    WHERE other.user_id >= origin
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT user_id, group_id, group_users, group_addresses
FROM members JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT address) AS group_addresses
    FROM members JOIN ties USING (user_id)
    GROUP BY ALL
) USING (group_id)
