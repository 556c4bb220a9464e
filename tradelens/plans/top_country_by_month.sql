WITH per AS (
  SELECT year(timezone('UTC', created_date))::INTEGER AS activity_year,
         month(timezone('UTC', created_date))::INTEGER AS activity_month,
         country, count(DISTINCT user_name) AS total_distinct_users
  FROM weblogs WHERE created_date IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT activity_year, activity_month, country, total_distinct_users FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_year, activity_month
                               ORDER BY total_distinct_users DESC, country) AS rn FROM per)
WHERE rn = 1
