SELECT user_name, min(created_date) AS session_start, max(created_date) AS session_end, count(*) AS requests
FROM (SELECT *, sum(CASE WHEN created_date - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY created_date, n) AS session
      FROM (SELECT user_name, created_date,
              row_number() OVER (PARTITION BY user_name ORDER BY created_date) AS n,
              lag(created_date) OVER (PARTITION BY user_name ORDER BY created_date) AS before
            FROM weblogs WHERE created_date IS NOT NULL))
GROUP BY user_name, session
