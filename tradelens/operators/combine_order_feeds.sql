SELECT * FROM new_orders
