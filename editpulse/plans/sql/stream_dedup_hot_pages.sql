WITH once_each AS (
    SELECT DISTINCT edit_id, event_time, server_name, title FROM article_edits
),
windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
    FROM once_each
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, server_name, title AS page_title, count(*) AS edit_count
FROM windowed
WHERE window_end <= final_watermark
GROUP BY ALL
HAVING count(*) >= 2
