WITH lines AS (
    SELECT *,
        CASE WHEN starts_with(line_text, 'data: ') AND try(json_type(line_text[7:])) = 'OBJECT'
            THEN line_text[7:] END AS event
    FROM feed_lines
)
SELECT date_trunc('hour', arrived_at) AS arrival_hour,
    CASE
        WHEN starts_with(line_text, 'data: ') IS NOT TRUE THEN 'not_data'
        WHEN event IS NULL THEN 'malformed'
        WHEN (json_type(event, '$.server_name') = 'VARCHAR'
            AND contains(event ->> 'server_name', 'lorepedia.example')) IS NOT TRUE
            THEN 'other_site'
        WHEN (event ->> 'type') IS DISTINCT FROM 'edit' THEN 'not_edit'
        WHEN (event -> 'namespace')::VARCHAR IS DISTINCT FROM '0' THEN 'not_article'
        ELSE 'kept'
    END AS outcome,
    count(*) AS line_count
FROM lines
GROUP BY ALL
