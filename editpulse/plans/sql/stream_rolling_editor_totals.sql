WITH windowed AS (
    SELECT bot, date_trunc('minute', event_time) - to_minutes(unnest(range(60))) AS window_start
    FROM article_edits
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM windowed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM article_edits)
GROUP BY ALL
