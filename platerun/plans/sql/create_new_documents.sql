WITH sent AS (SELECT delivery_id AS doc_id, count(*) AS messages FROM accepted_orders GROUP BY ALL)
SELECT doc_id, 'stored' AS origin, coalesce(messages, 0) AS conflict_count, date_text, food_price
FROM indexed_orders LEFT JOIN sent USING (doc_id)
UNION ALL
SELECT doc_id, 'created', messages - 1,
       regexp_replace(strftime(delivery_date, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', ''), food_price
FROM first_orders JOIN sent ON doc_id = delivery_id
WHERE doc_id NOT IN (SELECT doc_id FROM stored_documents)
