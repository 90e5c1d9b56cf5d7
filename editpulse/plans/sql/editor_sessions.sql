WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time)
            + INTERVAL 30 MINUTE AS opens
    FROM article_edits
    WHERE event_time IS NOT NULL AND user_name <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY event_time) AS nth
    FROM marked
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS edits, count(*) FILTER (bot) AS bot_edits,
    count(DISTINCT (server_name, title)) FILTER (server_name IS NOT NULL AND title IS NOT NULL)
        AS page_count
FROM numbered
GROUP BY user_name, nth
