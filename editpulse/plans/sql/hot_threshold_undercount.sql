WITH timed AS (
    SELECT *,
        count(*) OVER (PARTITION BY server_name, title, date_trunc('minute', event_time)) >= 2
            AS is_hot
    FROM article_edits
    WHERE event_time IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS window_hour, server_name, title AS page_title,
    count(*) AS true_edits, count(*) FILTER (is_hot) AS reported_edits,
    count(*) FILTER (NOT is_hot) AS missed_edits
FROM timed
GROUP BY ALL
HAVING true_edits >= 2 AND missed_edits >= 1
