SELECT CAST(timezone('UTC', created_date) AS DATE) AS activity_date, country,
       count(DISTINCT user_name) AS distinct_users
FROM weblogs WHERE created_date IS NOT NULL GROUP BY ALL
