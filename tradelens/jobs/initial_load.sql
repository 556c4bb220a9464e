SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM platform_orders
UNION ALL SELECT 'leads', 0
UNION ALL SELECT 'weblogs', 0
