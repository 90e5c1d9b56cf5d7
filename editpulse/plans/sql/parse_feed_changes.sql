WITH lines AS (
    SELECT *,
        CASE WHEN starts_with(line_text, 'data: ') AND try(json_type(line_text[7:])) = 'OBJECT'
            THEN line_text[7:] END AS event
    FROM feed_lines
)
SELECT event ->> 'server_name' AS server_name, event ->> 'type' AS change_type,
    CASE WHEN json_type(event, '$.namespace') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(event ->> 'namespace' AS BIGINT) END AS page_namespace,
    CASE WHEN json_type(event, '$.bot') = 'BOOLEAN' THEN (event ->> 'bot') = 'true' END AS bot,
    event ->> 'title' AS title, event ->> 'user' AS user_name,
    CASE WHEN json_type(event, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(event ->> 'timestamp' AS BIGINT) END AS epoch_seconds
FROM lines
WHERE event IS NOT NULL
