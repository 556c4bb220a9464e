WITH v AS (SELECT DISTINCT country, user_name FROM weblogs WHERE country IS NOT NULL),
t AS (
  SELECT v.country, o.prod_id, count(*) AS total_orders
  FROM orders o JOIN customers c ON o.customer_id = c.customer_id JOIN v ON v.user_name = c.user_name
  WHERE o.prod_id IS NOT NULL GROUP BY ALL
)
SELECT country, product_rank::INTEGER AS product_rank, prod_id, total_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_orders DESC, prod_id) AS product_rank FROM t)
WHERE product_rank <= 10
