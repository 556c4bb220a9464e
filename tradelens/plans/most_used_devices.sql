SELECT device, count(*) AS total_devices FROM weblogs GROUP BY device
ORDER BY total_devices DESC, device LIMIT 5
