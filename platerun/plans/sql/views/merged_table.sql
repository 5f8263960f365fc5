-- The stored orders with the topic upserted into them.
SELECT * FROM order_table
UNION ALL
SELECT * FROM stored_deliveries ANTI JOIN order_table USING (delivery_id)
