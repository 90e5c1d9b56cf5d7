WITH stored AS (
    SELECT 'domain' AS summary, date_trunc('hour', window_start) AS window_hour FROM domain_history
    UNION ALL
    SELECT 'page', date_trunc('hour', window_start) FROM page_history
)
SELECT summary, window_hour,
    (window_hour + INTERVAL 1 HOUR <= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 3 DAY)
        IS TRUE AS expired,
    count(*) AS rows_before, CASE WHEN expired THEN 0 ELSE count(*) END AS rows_after
FROM stored
GROUP BY summary, window_hour
