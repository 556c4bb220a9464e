SELECT 'direct' AS source, feed_date AS file_date, count(*) AS total_rows,
  count(*) FILTER (WHERE created_date < timezone('UTC', feed_date::TIMESTAMP) - INTERVAL 23 HOUR) AS late_rows,
  count(*) FILTER (WHERE created_date >= timezone('UTC', feed_date::TIMESTAMP)) AS early_rows,
  count(*) FILTER (WHERE created_date IS NULL) AS null_time_rows
FROM direct_orders WHERE _ok GROUP BY feed_date
UNION ALL
SELECT 'lead', feed_date, count(*),
  count(*) FILTER (WHERE created_date < timezone('UTC', feed_date::TIMESTAMP) - INTERVAL 23 HOUR),
  count(*) FILTER (WHERE created_date >= timezone('UTC', feed_date::TIMESTAMP)),
  count(*) FILTER (WHERE created_date IS NULL)
FROM leads WHERE _ok GROUP BY feed_date
UNION ALL
SELECT 'log', log_date, count(*),
  count(*) FILTER (WHERE created_date < timezone('UTC', log_date::TIMESTAMP)),
  count(*) FILTER (WHERE created_date >= timezone('UTC', log_date::TIMESTAMP) + INTERVAL 1 DAY),
  count(*) FILTER (WHERE created_date IS NULL)
FROM weblogs GROUP BY log_date
