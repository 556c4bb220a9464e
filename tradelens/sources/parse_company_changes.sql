SELECT change_date, change_kind, line_no, company_id, company_name FROM changes WHERE _ok
