WITH lines AS (
  SELECT company_id, company_name, change_kind,
         (change_date, CASE WHEN change_kind = 'insert' THEN 0 ELSE 1 END, line_no) AS pos
  FROM changes WHERE _ok AND change_date <= DATE '2024-08-15'
), first_insert AS (
  SELECT company_id, min(pos) AS fi FROM lines WHERE change_kind = 'insert' GROUP BY company_id
), effective AS (
  SELECT l.* FROM lines l LEFT JOIN first_insert f USING (company_id)
  WHERE l.change_kind = 'insert' OR l.company_id IN (SELECT company_id FROM companies) OR f.fi < l.pos
), winners AS (
  SELECT company_id, company_name FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY pos DESC) AS rn FROM effective)
  WHERE rn = 1
)
SELECT company_id, company_name FROM companies WHERE company_id NOT IN (SELECT company_id FROM winners)
UNION ALL SELECT company_id, company_name FROM winners
