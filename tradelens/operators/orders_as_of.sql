SELECT * FROM orders WHERE load_date <= DATE '2024-08-15'
