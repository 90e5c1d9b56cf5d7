WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY server_name, title ORDER BY event_time)
            + INTERVAL 5 MINUTE AS opens
    FROM article_edits
    WHERE event_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY server_name, title ORDER BY event_time) AS burst
    FROM marked
)
SELECT server_name, title AS page_title, min(event_time) AS burst_start,
    max(event_time) + INTERVAL 5 MINUTE AS burst_end, count(*) AS edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM numbered
GROUP BY server_name, title, burst
HAVING count(*) >= 5
    AND burst_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM article_edits)
