WITH instants AS (
    SELECT DISTINCT server_name, event_time FROM article_edits WHERE event_time IS NOT NULL
)
SELECT server_name, event_time AS last_edit_at, event_time + INTERVAL 30 MINUTE AS alert_at
FROM instants
QUALIFY alert_at <= max(event_time) OVER () - INTERVAL 1 MINUTE
    AND (lead(event_time) OVER (PARTITION BY server_name ORDER BY event_time) <= alert_at)
        IS NOT TRUE
