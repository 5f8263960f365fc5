SELECT merged.*,
       CASE WHEN delivery_id NOT IN (SELECT delivery_id FROM order_table) THEN 'kept'
            WHEN old.delivery_id IS NULL THEN 'inserted'
            WHEN merged IS NOT DISTINCT FROM old THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM merged_table AS merged LEFT JOIN stored_deliveries AS old USING (delivery_id)
