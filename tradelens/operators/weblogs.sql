-- Weblogs: each good log line with login, country of its IPv4 range, device and UTC time.
WITH addr AS (
  SELECT *,
    CASE WHEN regexp_full_match(client_ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
          AND TRY_CAST(split_part(client_ip, '.', 1) AS INTEGER) <= 255
          AND TRY_CAST(split_part(client_ip, '.', 2) AS INTEGER) <= 255
          AND TRY_CAST(split_part(client_ip, '.', 3) AS INTEGER) <= 255
          AND TRY_CAST(split_part(client_ip, '.', 4) AS INTEGER) <= 255
    THEN TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
       + TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
       + TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ipnum
  FROM access_log WHERE _ok
)
SELECT a.log_date, a.line_no, a.user_name, r.country,
  CASE WHEN contains(a.user_agent, 'iPad') THEN 'Apple iPad'
       WHEN contains(a.user_agent, 'iPod') THEN 'Apple iPod'
       WHEN contains(a.user_agent, 'iPhone') THEN 'Apple iPhone'
       WHEN contains(a.user_agent, 'Android') THEN 'Android Device'
       WHEN contains(a.user_agent, 'Macintosh') THEN 'Apple Macintosh'
       WHEN contains(a.user_agent, 'Windows') THEN 'Windows Desktop'
       WHEN contains(a.user_agent, 'Linux') THEN 'Linux Desktop'
       ELSE 'Unknown' END AS device,
  CASE WHEN regexp_full_match(a.log_time,
         '\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):?([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\]')
       THEN try_strptime(regexp_replace(a.log_time,
         '^\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):?([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\]$',
         '\1/\2/\3:\4:\5:\6 \7'), '%d/%b/%Y:%H:%M:%S %z') END AS created_date,
  a.client_ip, a.log_time, a.user_agent
FROM addr a LEFT JOIN ip_ranges r ON a.ipnum BETWEEN r.ip_start AND r.ip_end
