WITH g AS (
  SELECT company_id, prod_id, month(created_date) AS sale_month, year(created_date) AS sale_year,
         sum(prod_quote_price) AS total_sales, count(*) AS units
  FROM orders GROUP BY ALL
), c AS (
  SELECT g.*, g.total_sales - p.prod_unit_price * g.units AS profit
  FROM g JOIN products p ON g.prod_id = p.prod_id WHERE g.company_id IS NOT NULL
)
SELECT sale_month::INTEGER AS sale_month, sale_year::INTEGER AS sale_year,
       CAST(round(sum(total_sales), 2) AS DECIMAL(18,2)) AS monthly_sales,
       CAST(round(sum(profit), 2) AS DECIMAL(18,2)) AS monthly_profit
FROM c GROUP BY sale_month, sale_year
ORDER BY monthly_profit DESC NULLS LAST, sale_year, sale_month
