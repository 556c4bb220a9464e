WITH state AS (SELECT * FROM orders WHERE load_date <= DATE '2024-08-15'
), logs AS (SELECT * FROM weblogs WHERE log_date <= DATE '2024-08-15'
), groups AS (
  SELECT g.company_id, g.prod_id, month(g.created_date) AS m, year(g.created_date) AS y
  FROM state g JOIN products p ON g.prod_id = p.prod_id WHERE g.company_id IS NOT NULL
), top AS (
  SELECT country FROM logs WHERE country IS NOT NULL GROUP BY country
  ORDER BY count(DISTINCT user_name) DESC, country LIMIT 1
), visitors AS (SELECT DISTINCT user_name FROM logs WHERE country IN (SELECT country FROM top))
SELECT 'orders_added' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM new_orders WHERE feed_date = DATE '2024-08-15'
UNION ALL SELECT 'leads_added', count(*) FROM leads WHERE _ok AND feed_date = DATE '2024-08-15'
UNION ALL SELECT 'weblogs_added', count(*) FROM weblogs WHERE log_date = DATE '2024-08-15'
UNION ALL SELECT 'quarantined',
  (SELECT count(*) FROM direct_orders WHERE NOT _ok AND feed_date = DATE '2024-08-15')
  + (SELECT count(*) FROM leads WHERE NOT _ok AND feed_date = DATE '2024-08-15')
  + (SELECT count(*) FROM access_log WHERE NOT _ok AND log_date = DATE '2024-08-15')
UNION ALL SELECT 'monthly_sales', count(*) FROM (SELECT DISTINCT m, y FROM groups)
UNION ALL SELECT 'total_leads', count(*) FROM (
  SELECT DISTINCT customer_id FROM state WHERE is_lead_sale AND crm_lead_id <> -1)
UNION ALL SELECT 'most_used_devices', least(5, (SELECT count(DISTINCT device) FROM logs))
UNION ALL SELECT 'most_popular_products', count(*) FROM (
  SELECT DISTINCT o.prod_id FROM state o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.user_name IN (SELECT user_name FROM visitors))
