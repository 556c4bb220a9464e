SELECT log_date, line_no, user_name, country, device, created_date FROM weblogs
