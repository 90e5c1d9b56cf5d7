WITH stored AS (
    SELECT server_name, date_trunc('minute', window_start) AS minute,
        coalesce(sum(total_edits), 0)::BIGINT AS n
    FROM domain_history
    WHERE window_start IS NOT NULL
    GROUP BY ALL
),
thresholds AS (
    SELECT server_name, list(n ORDER BY n)[(99 * count(*) + 99) // 100] AS threshold
    FROM stored
    GROUP BY server_name
),
windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
    FROM article_edits
    WHERE event_time IS NOT NULL
)
SELECT window_start, server_name, count(*) AS edits, threshold
FROM windowed JOIN thresholds USING (server_name)
WHERE window_end <= final_watermark
GROUP BY window_start, server_name, threshold
HAVING count(*) > threshold
