WITH top AS (
  SELECT country FROM weblogs WHERE country IS NOT NULL GROUP BY country
  ORDER BY count(DISTINCT user_name) DESC, country LIMIT 1
), v AS (SELECT DISTINCT country, user_name FROM weblogs WHERE country IN (SELECT country FROM top))
SELECT DISTINCT o.prod_id, v.country
FROM orders o JOIN customers c ON o.customer_id = c.customer_id JOIN v ON v.user_name = c.user_name
