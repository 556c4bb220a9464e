SELECT company_id, prod_id, month(created_date)::INTEGER AS sale_month, year(created_date)::INTEGER AS sale_year,
       CAST(sum(prod_quote_price) AS DECIMAL(25,4)) AS total_sales, count(*) AS total_units_sold
FROM orders GROUP BY ALL
