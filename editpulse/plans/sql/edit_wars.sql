WITH once_each AS (
    SELECT DISTINCT server_name, title, event_time, user_name, edit_id
    FROM article_edits
    WHERE server_name IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL
        AND user_name <> ''
),
comebacks AS (
    SELECT *, lag(user_name) OVER page AS opponent
    FROM once_each
    WINDOW page AS (PARTITION BY server_name, title ORDER BY event_time, edit_id, user_name)
    QUALIFY user_name <> opponent AND user_name = lag(user_name, 2) OVER page
        AND event_time <= lag(event_time, 2) OVER page + INTERVAL 60 MINUTE
)
SELECT server_name, title, least(user_name, opponent) AS user_a,
    greatest(user_name, opponent) AS user_b, count(*) AS comebacks, min(event_time) AS first_at,
    max(event_time) AS last_at
FROM comebacks
GROUP BY ALL
HAVING count(*) >= 3
