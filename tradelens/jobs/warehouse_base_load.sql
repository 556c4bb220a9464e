WITH checked AS (
  SELECT 'companies' AS table_name,
         company_id IS NULL OR company_name IS NULL OR octet_length(encode(company_name)) > 2048 AS rejected
  FROM companies
  UNION ALL
  SELECT 'customers',
         customer_id IS NULL OR full_name IS NULL OR dob IS NULL OR user_name IS NULL OR email IS NULL
         OR most_freq_city IS NULL OR most_freq_cntry IS NULL
         OR octet_length(encode(full_name)) > 2048 OR octet_length(encode(user_name)) > 2048
         OR octet_length(encode(email)) > 2048 OR octet_length(encode(most_freq_city)) > 2048
         OR octet_length(encode(most_freq_cntry)) > 3
  FROM customers
  UNION ALL
  SELECT 'products',
         prod_id IS NULL OR prod_unit_price IS NULL OR prod_currency_code IS NULL OR supplier_id IS NULL
         OR coalesce(octet_length(encode(prod_name)) > 4096, false) OR octet_length(encode(prod_currency_code)) > 3
  FROM products
  UNION ALL
  SELECT 'orders',
         order_id IS NULL OR prod_id IS NULL OR customer_id IS NULL OR prod_quote_price IS NULL
         OR is_lead_sale IS NULL OR crm_lead_id IS NULL OR company_id IS NULL OR created_date IS NULL
  FROM platform_orders
)
SELECT table_name, count(*) FILTER (WHERE NOT rejected) AS loaded_rows,
       count(*) FILTER (WHERE rejected) AS rejected_rows
FROM checked GROUP BY table_name
