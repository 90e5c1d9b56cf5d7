WITH accepted AS (
    SELECT server_name, bot, try(to_timestamp(epoch_seconds)) AS event_time
    FROM change_events
    WHERE contains(server_name, 'lorepedia.example') AND change_type = 'edit' AND page_namespace = 0
        AND epoch_seconds - floor(epoch(arrived_at)) BETWEEN -3 * 86400 AND 60
),
windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
    FROM accepted
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, server_name, count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM windowed
WHERE window_end <= final_watermark
GROUP BY ALL
