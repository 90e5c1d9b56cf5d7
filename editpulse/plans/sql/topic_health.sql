WITH messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS event
    FROM topic_messages
),
hourly AS (
    SELECT *, date_trunc('hour', arrived_at) AS arrival_hour,
        count(*) OVER (PARTITION BY date_trunc('hour', arrived_at), msg_key) AS key_messages
    FROM messages
)
SELECT arrival_hour, count(*) AS message_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(event) AS unreadable,
    count(event) FILTER (regexp_full_match(event -> 'timestamp', '-?[0-9]+') IS NOT TRUE)
        AS untimed,
    count(event) FILTER (msg_key IS DISTINCT FROM encode(event ->> 'server_name')) AS wrong_key,
    max(key_messages) AS top_key_messages
FROM hourly
GROUP BY arrival_hour
