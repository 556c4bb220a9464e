WITH baskets AS (
  SELECT DISTINCT customer_id, CAST(created_date AS DATE) AS day, prod_id
  FROM orders
  WHERE created_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
    AND prod_id IN (SELECT prod_id FROM products)
), shared AS (
  SELECT a.prod_id, b.prod_id AS companion_id, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.day = b.day AND a.prod_id <> b.prod_id
  GROUP BY ALL
)
SELECT prod_id, CAST(row_number() OVER (PARTITION BY prod_id ORDER BY baskets DESC, companion_id) AS INTEGER) AS companion_rank,
       companion_id, baskets
FROM shared
QUALIFY companion_rank <= 5
