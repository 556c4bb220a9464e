SELECT customer_id, count(*) AS total_leads FROM orders
WHERE is_lead_sale AND crm_lead_id <> -1 GROUP BY customer_id
