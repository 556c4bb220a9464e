SELECT company_id, company_name FROM companies
UNION ALL
SELECT company_id, company_name FROM changes WHERE _ok AND change_kind = 'insert'
