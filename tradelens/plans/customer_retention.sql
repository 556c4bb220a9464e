WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_date) AS DATE) AS month
  FROM orders
  WHERE created_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
), started AS (
  SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT first_month, count(*) AS everyone FROM started GROUP BY first_month
)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(everyone) AS share
FROM active JOIN started USING (customer_id) JOIN sizes USING (first_month)
GROUP BY first_month, months_later
