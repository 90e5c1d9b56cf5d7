WITH lines AS (
    SELECT *,
        CASE WHEN starts_with(line_text, 'data: ') AND try(json_type(line_text[7:])) = 'OBJECT'
            THEN line_text[7:] END AS event
    FROM feed_lines
)
SELECT field.key AS field_name,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN if(regexp_full_match(field.value, '-?[0-9]+'), 'integer', 'number')
        ELSE lower(field.type)
    END AS json_kind,
    count(*) AS event_count, count(*) / (SELECT count(event) FROM lines) AS share,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM lines, LATERAL json_each(event) AS field
GROUP BY field_name, json_kind
