SELECT device, count(*) AS total_devices FROM weblogs GROUP BY device
