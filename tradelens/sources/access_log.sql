-- Access-log lines split into the nine combined-format fields; _ok marks good lines.
WITH m AS (
  SELECT log_date, line_no, line,
    regexp_full_match(line, '([^ ]+) ([^ ]+) ([^ ]+) (\[[^\]]*\]) "([^"]*)" ([0-9]{3}) ([^ ]+) "([^"]*)" "([^"]*)"') AS _ok,
    regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) (\[[^\]]*\]) "([^"]*)" ([0-9]{3}) ([^ ]+) "([^"]*)" "([^"]*)"$',
      ['client_ip', 'client_identity', 'user_name', 'log_time', 'request', 'status', 'bytes_sent', 'referer', 'user_agent']) AS p
  FROM access_log_lines
)
SELECT log_date, line_no, line, _ok,
  p.client_ip, p.client_identity, p.user_name, p.log_time, p.request,
  CAST(p.status AS INTEGER) AS status,
  CASE WHEN regexp_full_match(p.bytes_sent, '[0-9]+') THEN TRY_CAST(p.bytes_sent AS BIGINT) END AS bytes_sent,
  p.referer, p.user_agent
FROM m
