SELECT date_trunc('hour', event_time) AS window_hour, server_name, count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits,
    max(arrived_at) AS last_arrived_at
FROM article_edits
WHERE event_time IS NOT NULL
GROUP BY ALL
