SELECT * FROM order_table
