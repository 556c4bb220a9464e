WITH loaded_companies AS (
  SELECT company_id, company_name FROM companies
  WHERE company_id IS NOT NULL AND company_name IS NOT NULL AND octet_length(encode(company_name)) <= 2048
), company_actions AS (
  SELECT 'companies' AS table_name, c.company_id AS row_id,
         CASE WHEN c.company_name IS NULL OR octet_length(encode(c.company_name)) > 2048 THEN 'rejected'
              WHEN c.company_id NOT IN (SELECT company_id FROM loaded_companies) THEN 'inserted'
              WHEN EXISTS (SELECT 1 FROM loaded_companies l
                           WHERE l.company_id = c.company_id AND l.company_name <> c.company_name) THEN 'updated'
         END AS action
  FROM current_companies c
), loaded_orders AS (
  SELECT order_id, (prod_id, customer_id, CAST(prod_quote_price AS DECIMAL(15,4)), is_lead_sale, crm_lead_id,
                    company_id, created_date) AS content
  FROM platform_orders
  WHERE order_id IS NOT NULL AND prod_id IS NOT NULL AND customer_id IS NOT NULL AND prod_quote_price IS NOT NULL
    AND is_lead_sale IS NOT NULL AND crm_lead_id IS NOT NULL AND company_id IS NOT NULL AND created_date IS NOT NULL
), contents AS (
  SELECT order_id, min(content) AS least, max(content) AS greatest FROM loaded_orders GROUP BY order_id
), order_actions AS (
  SELECT 'orders' AS table_name, o.order_id AS row_id,
         CASE WHEN prod_id IS NULL OR customer_id IS NULL OR prod_quote_price IS NULL OR is_lead_sale IS NULL
                OR crm_lead_id IS NULL OR company_id IS NULL OR created_date IS NULL THEN 'rejected'
              WHEN c.order_id IS NULL THEN 'inserted'
              WHEN least <> (prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id, company_id, created_date)
                OR greatest <> (prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id, company_id, created_date)
              THEN 'updated'
         END AS action
  FROM current_orders o LEFT JOIN contents c ON c.order_id = o.order_id
)
SELECT * FROM company_actions WHERE action IS NOT NULL
UNION ALL SELECT * FROM order_actions WHERE action IS NOT NULL
