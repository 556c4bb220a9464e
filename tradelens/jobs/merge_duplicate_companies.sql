WITH named AS (
  SELECT company_id, lower(trim(company_name, E' \t\r\n')) AS name FROM current_companies
), merged AS (
  SELECT company_id, surviving_id
  FROM (SELECT company_id, min(company_id) OVER (PARTITION BY name) AS surviving_id FROM named WHERE name <> '')
  WHERE company_id <> surviving_id
)
SELECT company_id, surviving_id,
       (SELECT count(*) FROM products WHERE supplier_id = merged.company_id) AS products_moved,
       (SELECT count(*) FROM orders WHERE orders.company_id = merged.company_id) AS orders_moved
FROM merged
