SELECT v.device, v.country, count(*) AS orders, CAST(sum(o.prod_quote_price) AS DECIMAL(25, 4)) AS sales
FROM (SELECT o.*, c.user_name FROM orders o LEFT JOIN customers c USING (customer_id)) o
ASOF LEFT JOIN (
  SELECT user_name, created_date, device, country FROM weblogs WHERE created_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_name, created_date ORDER BY log_date DESC, line_no DESC) = 1) v
ON o.user_name = v.user_name AND o.created_date >= v.created_date
GROUP BY v.device, v.country
