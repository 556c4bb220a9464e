WITH winners AS (
  SELECT company_id, company_name FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id
        ORDER BY change_date DESC, CASE WHEN change_kind = 'insert' THEN 0 ELSE 1 END DESC, line_no DESC) AS rn
    FROM changes WHERE _ok) WHERE rn = 1
)
SELECT company_id, company_name FROM companies WHERE company_id NOT IN (SELECT company_id FROM winners)
UNION ALL
SELECT company_id, company_name FROM winners
