SELECT DISTINCT o.customer_id, o.prod_id, c.user_name
FROM orders o JOIN customers c ON o.customer_id = c.customer_id
