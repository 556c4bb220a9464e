SELECT user_name, count(*) AS customer_count, min(customer_id) AS min_customer_id,
       max(customer_id) AS max_customer_id
FROM customers WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(*) >= 2
