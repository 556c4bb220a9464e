-- The order history: platform orders loaded on 2024-06-30 plus every feed day's new orders.
SELECT DATE '2024-06-30' AS load_date, order_id, prod_id, customer_id,
       CAST(prod_quote_price AS DECIMAL(15,4)) AS prod_quote_price, is_lead_sale, crm_lead_id,
       company_id, created_date
FROM platform_orders
UNION ALL
SELECT feed_date, order_id, prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id,
       company_id, created_date
FROM new_orders
