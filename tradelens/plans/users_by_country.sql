SELECT country, count(DISTINCT user_name) AS total_distinct_users FROM weblogs GROUP BY country
