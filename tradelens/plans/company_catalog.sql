SELECT o.prod_id, o.company_id, p.supplier_id, CAST(p.prod_unit_price AS DECIMAL(15,4)) AS prod_unit_price
FROM (SELECT DISTINCT prod_id, company_id FROM orders WHERE prod_id IS NOT NULL) o
JOIN products p ON o.prod_id = p.prod_id
