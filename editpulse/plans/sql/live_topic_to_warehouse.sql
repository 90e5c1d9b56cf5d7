WITH messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS event
    FROM topic_messages
),
edits AS (
    SELECT arrived_at, event ->> 'server_name' AS server_name, event ->> 'title' AS title,
        CASE WHEN json_type(event, '$.bot') = 'BOOLEAN' THEN (event ->> 'bot') = 'true' END AS bot,
        to_timestamp(CASE WHEN json_type(event, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(event ->> 'timestamp' AS BIGINT) END) AS event_time
    FROM messages
),
windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
    FROM edits
    WHERE event_time IS NOT NULL
)
SELECT 'domain' AS summary, window_start, window_end, server_name, NULL::VARCHAR AS page_title,
    count(*) AS edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM windowed
WHERE window_end <= final_watermark
GROUP BY window_start, window_end, server_name
UNION ALL
SELECT 'page', window_start, window_end, server_name, title, count(*), NULL, NULL
FROM windowed
WHERE window_end <= final_watermark
GROUP BY window_start, window_end, server_name, title
HAVING count(*) >= 2
