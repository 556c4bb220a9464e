WITH top AS (
  SELECT country FROM weblogs WHERE country IS NOT NULL GROUP BY country
  ORDER BY count(DISTINCT user_name) DESC, country LIMIT 1
)
SELECT user_name, country FROM weblogs WHERE country IN (SELECT country FROM top)
