SELECT row_number() OVER (ORDER BY server_name)::INTEGER AS place, server_name
FROM page_history
WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
GROUP BY server_name
ORDER BY place
