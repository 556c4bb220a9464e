SELECT feed_date, line_no, crm_lead_id, prod_id, prod_quote_price, quote_value, is_lead_sale,
       order_id, customer_id, company_id, created_date
FROM leads WHERE _ok
