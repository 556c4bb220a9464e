SELECT date_trunc('hour', created_date) AS window_start, country, count(*) AS requests,
       count(DISTINCT user_name) AS distinct_users
FROM weblogs WHERE created_date IS NOT NULL GROUP BY ALL
