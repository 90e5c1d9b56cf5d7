WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        arrived_at < TIMESTAMPTZ '2024-03-05 12:00:00+00' AS in_first_run,
        event_time >= TIMESTAMPTZ '2024-03-05 06:00:00+00'
            AND event_time < TIMESTAMPTZ '2024-03-05 12:00:00+00' AS is_rebuilt,
        max(event_time) FILTER (in_first_run) OVER () AS first_newest,
        max(event_time) OVER () AS newest
    FROM article_edits
    WHERE event_time IS NOT NULL
),
counted AS (
    SELECT DISTINCT edit_id, user_name, event_time, window_start, server_name, title, bot
    FROM timed WHERE is_rebuilt
    UNION ALL
    SELECT edit_id, user_name, event_time, window_start, server_name, title, bot
    FROM timed
    WHERE NOT is_rebuilt AND window_start + INTERVAL 2 MINUTE <= newest
        AND (in_first_run OR (window_start + INTERVAL 2 MINUTE <= first_newest) IS NOT TRUE)
)
SELECT 'domain' AS summary, window_start, server_name, NULL::VARCHAR AS page_title,
    count(*) AS edits, count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM counted GROUP BY window_start, server_name
UNION ALL
SELECT 'page', window_start, server_name, title, count(*), NULL, NULL
FROM counted GROUP BY window_start, server_name, title HAVING count(*) >= 2
