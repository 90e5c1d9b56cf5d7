WITH lines AS (
    SELECT *,
        CASE WHEN starts_with(line_text, 'data: ') AND try(json_type(line_text[7:])) = 'OBJECT'
            THEN line_text[7:] END AS event
    FROM feed_lines
),
edits AS (
    SELECT arrived_at, event ->> 'server_name' AS server_name, event ->> 'title' AS title,
        CASE WHEN json_type(event, '$.bot') = 'BOOLEAN' THEN (event ->> 'bot') = 'true' END AS bot,
        to_timestamp(CASE WHEN json_type(event, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(event ->> 'timestamp' AS BIGINT) END) AS event_time
    FROM lines
    WHERE json_type(event, '$.server_name') = 'VARCHAR'
        AND contains(event ->> 'server_name', 'lorepedia.example')
        AND (event ->> 'type') = 'edit'
        AND (event -> 'namespace')::VARCHAR = '0'
),
windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
    FROM edits
    WHERE event_time IS NOT NULL
),
domains AS (
    SELECT server_name, count(*) FILTER (bot) AS total_bot_edits,
        count(*) FILTER (NOT bot) AS total_human_edits
    FROM windowed
    WHERE window_end <= final_watermark
        AND window_start >= TIMESTAMPTZ '2024-03-06 05:50:30+00' - INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_bot_edits + total_human_edits DESC, server_name)::INTEGER
    AS place, *
FROM domains
QUALIFY place <= 5
