-- Each feed day's new orders: direct orders and converted leads.
SELECT 'direct' AS source, feed_date, line_no, order_id, prod_id, customer_id, prod_quote_price,
       is_lead_sale, crm_lead_id, company_id, created_date
FROM direct_orders WHERE _ok
UNION ALL
SELECT 'lead', feed_date, line_no, order_id, prod_id, customer_id, prod_quote_price,
       is_lead_sale, crm_lead_id, company_id, created_date
FROM leads WHERE _ok AND is_lead_sale AND order_id IS NOT NULL
