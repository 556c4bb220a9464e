SELECT feed_date, line_no, crm_lead_id, prod_id, prod_quote_price, quote_value, is_lead_sale,
       order_id, customer_id, company_id, created_date
FROM (SELECT *, row_number() OVER (PARTITION BY crm_lead_id ORDER BY feed_date DESC, line_no DESC) AS rn
      FROM leads WHERE _ok AND crm_lead_id IS NOT NULL)
WHERE rn = 1
