WITH groups AS (
  SELECT g.company_id, g.prod_id, month(g.created_date) AS m, year(g.created_date) AS y
  FROM orders g JOIN products p ON g.prod_id = p.prod_id WHERE g.company_id IS NOT NULL
), top AS (
  SELECT country FROM weblogs WHERE country IS NOT NULL GROUP BY country
  ORDER BY count(DISTINCT user_name) DESC, country LIMIT 1
), visitors AS (SELECT DISTINCT user_name FROM weblogs WHERE country IN (SELECT country FROM top))
SELECT 'monthly_sales' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT m, y FROM groups)
UNION ALL SELECT 'total_leads', count(*) FROM (
  SELECT DISTINCT customer_id FROM orders WHERE is_lead_sale AND crm_lead_id <> -1)
UNION ALL SELECT 'most_used_devices', least(5, (SELECT count(DISTINCT device) FROM weblogs))
UNION ALL SELECT 'most_popular_products', count(*) FROM (
  SELECT DISTINCT o.prod_id FROM orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.user_name IN (SELECT user_name FROM visitors))
