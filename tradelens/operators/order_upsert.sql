WITH delivered AS (
  SELECT 0 AS phase, DATE '2024-06-30' AS load_date, 0 AS src, NULL::BIGINT AS line_no,
         order_id, prod_id, customer_id, CAST(prod_quote_price AS DECIMAL(15,4)) AS prod_quote_price,
         is_lead_sale, crm_lead_id, company_id, created_date
  FROM platform_orders
  UNION ALL
  SELECT 1, feed_date, CASE WHEN source = 'direct' THEN 0 ELSE 1 END, line_no,
         order_id, prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id, company_id,
         created_date
  FROM new_orders
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY phase DESC, load_date DESC, src DESC, line_no DESC NULLS LAST, created_date DESC,
               prod_id DESC NULLS LAST, customer_id DESC NULLS LAST, prod_quote_price DESC NULLS LAST,
               is_lead_sale DESC NULLS LAST, crm_lead_id DESC NULLS LAST, company_id DESC NULLS LAST) AS rn
  FROM delivered WHERE order_id IS NOT NULL
)
SELECT load_date, order_id, prod_id, customer_id, prod_quote_price, is_lead_sale, crm_lead_id,
       company_id, created_date
FROM ranked WHERE rn = 1
