SELECT log_date, line_no, client_ip, country FROM weblogs
