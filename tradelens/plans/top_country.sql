SELECT country, count(DISTINCT user_name) AS total_distinct_users FROM weblogs
WHERE country IS NOT NULL GROUP BY country ORDER BY total_distinct_users DESC, country LIMIT 1
