WITH seen AS (
    SELECT *, date_trunc('minute', window_start) + to_minutes(unnest(range(62))) AS refresh_at
    FROM page_history
),
totals AS (
    SELECT refresh_at, server_name, page_title,
        coalesce(sum(edit_count), 0)::BIGINT AS total_edits_hour
    FROM seen
    WHERE window_start >= refresh_at - INTERVAL 60 MINUTE AND window_start < refresh_at
    GROUP BY ALL
)
SELECT refresh_at,
    row_number() OVER (
        PARTITION BY refresh_at ORDER BY total_edits_hour DESC, server_name, page_title
    )::INTEGER AS place,
    server_name, page_title, total_edits_hour
FROM totals
QUALIFY place <= 3
