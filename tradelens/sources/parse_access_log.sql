SELECT log_date, line_no, client_ip, client_identity, user_name, log_time, request, status,
       bytes_sent, referer, user_agent
FROM access_log WHERE _ok
