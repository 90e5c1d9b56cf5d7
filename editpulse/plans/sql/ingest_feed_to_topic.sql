WITH lines AS (
    SELECT *,
        CASE WHEN starts_with(line_text, 'data: ') AND try(json_type(line_text[7:])) = 'OBJECT'
            THEN line_text[7:] END AS event
    FROM feed_lines
)
SELECT line_id, event ->> 'server_name' AS msg_key, event AS msg_value
FROM lines
WHERE json_type(event, '$.server_name') = 'VARCHAR'
    AND contains(event ->> 'server_name', 'lorepedia.example')
    AND (event ->> 'type') = 'edit'
    AND (event -> 'namespace')::VARCHAR = '0'
