WITH winners AS (
  SELECT company_id, company_name FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY change_date DESC, line_no DESC) AS rn
    FROM changes WHERE _ok AND change_kind = 'update') WHERE rn = 1
)
SELECT c.company_id, CASE WHEN w.company_id IS NOT NULL THEN w.company_name ELSE c.company_name END AS company_name
FROM companies c LEFT JOIN winners w ON c.company_id = w.company_id
