WITH RECURSIVE human_edits AS (
    SELECT *
    FROM article_edits
    WHERE NOT bot AND server_name IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL
        AND user_name <> ''
),
moves AS (
    SELECT server_name, user_name, lag(title) OVER trail AS source, title AS target
    FROM human_edits
    WINDOW trail AS (PARTITION BY server_name, user_name ORDER BY event_time, edit_id, title)
    QUALIFY source <> target AND event_time <= lag(event_time) OVER trail + INTERVAL 30 MINUTE
),
links AS (
    SELECT server_name, source, target
    FROM (FROM moves UNION SELECT server_name, user_name, target, source FROM moves)
    GROUP BY ALL
    HAVING count(*) >= 2
),
reaches(server_name, title, other) AS (
    SELECT server_name, source, source FROM links
    UNION
    SELECT server_name, title, target FROM reaches JOIN links USING (server_name)
    WHERE source = other
)
SELECT server_name, title, min(other) AS topic_title, count(*) AS topic_pages
FROM reaches
GROUP BY ALL
