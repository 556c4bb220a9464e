SELECT feed_date, line_no, order_id, prod_id, customer_id, prod_quote_price, is_lead_sale,
       crm_lead_id, company_id, created_date
FROM new_orders WHERE source = 'lead'
