WITH messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
        CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS event
    FROM topic_messages
)
SELECT message_id, event ->> 'server_name' AS server_name, event ->> 'type' AS change_type,
    CASE WHEN json_type(event, '$.bot') = 'BOOLEAN' THEN (event ->> 'bot') = 'true' END AS bot,
    event ->> 'title' AS title, event ->> 'user' AS user_name,
    CASE WHEN json_type(event, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(event ->> 'timestamp' AS BIGINT) END AS epoch_seconds,
    try(to_timestamp(epoch_seconds)) AS event_time
FROM messages
