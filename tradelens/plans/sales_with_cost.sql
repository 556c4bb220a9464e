WITH g AS (
  SELECT company_id, prod_id, month(created_date)::INTEGER AS sale_month, year(created_date)::INTEGER AS sale_year,
         CAST(sum(prod_quote_price) AS DECIMAL(25,4)) AS total_sales, count(*) AS total_units_sold
  FROM orders GROUP BY ALL
)
SELECT g.*, CAST(p.prod_unit_price AS DECIMAL(15,4)) AS prod_unit_price,
       CAST(g.total_sales - p.prod_unit_price * g.total_units_sold AS DECIMAL(38,4)) AS total_profit
FROM g JOIN products p ON g.prod_id = p.prod_id WHERE g.company_id IS NOT NULL
