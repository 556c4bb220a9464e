SELECT 'company_id' AS key_name, min(company_id)::BIGINT AS min_id, max(company_id)::BIGINT AS max_id FROM companies
UNION ALL SELECT 'customer_id', min(customer_id), max(customer_id) FROM customers
UNION ALL SELECT 'prod_id', min(prod_id), max(prod_id) FROM products
UNION ALL SELECT 'order_id', min(order_id), max(order_id) FROM orders
UNION ALL SELECT 'crm_lead_id', min(NULLIF(crm_lead_id, -1)), max(NULLIF(crm_lead_id, -1)) FROM orders
