SELECT order_id,
  count(DISTINCT row(prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id, company_id, created_date)) AS versions,
  count(*) FILTER (source = 'platform') AS platform_rows,
  count(*) FILTER (source = 'direct') AS direct_rows,
  count(*) FILTER (source = 'lead') AS lead_rows
FROM (
  SELECT 'platform' AS source, order_id, prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id, company_id, created_date
  FROM platform_orders
  UNION ALL
  SELECT source, order_id, prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id, company_id, created_date
  FROM new_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING versions > 1
