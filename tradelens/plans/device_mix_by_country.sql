SELECT country, device, count(*) AS requests, count(DISTINCT user_name) AS distinct_users
FROM weblogs GROUP BY country, device
