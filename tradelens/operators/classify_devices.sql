SELECT log_date, line_no, user_agent, device FROM weblogs
