WITH windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end
    FROM article_edits
    WHERE event_time IS NOT NULL
)
SELECT 'domain' AS summary, window_start, window_end, server_name, NULL::VARCHAR AS page_title,
    count(*) AS edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM windowed
GROUP BY window_start, window_end, server_name
UNION ALL
SELECT 'page', window_start, window_end, server_name, title, count(*), NULL, NULL
FROM windowed
GROUP BY window_start, window_end, server_name, title
HAVING count(*) >= 2
