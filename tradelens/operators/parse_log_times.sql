SELECT log_date, line_no, log_time, created_date FROM weblogs
