WITH page_minutes AS (
    SELECT server_name, title, date_trunc('minute', event_time) AS minute, count(*) AS delivered,
        count(DISTINCT (edit_id, event_time)) AS edits
    FROM article_edits
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('hour', minute) AS window_hour, server_name, sum(delivered)::BIGINT AS deliveries,
    sum(delivered - edits)::BIGINT AS redeliveries, count(*) FILTER (delivered >= 2) AS hot_minutes,
    count(*) FILTER (delivered >= 2 AND edits = 1) AS false_hot_minutes
FROM page_minutes
GROUP BY ALL
