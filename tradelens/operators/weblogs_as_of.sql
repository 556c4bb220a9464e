SELECT log_date, line_no, user_name, country, device, created_date FROM weblogs
WHERE log_date <= DATE '2024-08-15'
