WITH edits AS (
    SELECT *
    FROM article_edits
    WHERE server_name IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL
),
waits AS (
    SELECT human.server_name, (
        SELECT (epoch_us(min(later.event_time)) - epoch_us(human.event_time)) / 1e6
        FROM edits AS later
        WHERE later.bot AND later.server_name = human.server_name AND later.title = human.title
            AND later.event_time > human.event_time
            AND later.event_time <= human.event_time + INTERVAL 600 SECOND
    ) AS wait
    FROM edits AS human
    WHERE NOT human.bot
)
SELECT server_name, count(*) AS human_edits, count(wait) AS followed_edits,
    median(wait) AS median_wait_seconds
FROM waits
GROUP BY server_name
