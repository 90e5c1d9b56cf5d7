WITH two_hours AS (
    SELECT *, window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE AS is_recent
    FROM page_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 120 MINUTE
),
pages AS (
    SELECT server_name, page_title,
        coalesce(sum(edit_count) FILTER (is_recent), 0)::BIGINT AS recent_edits,
        coalesce(sum(edit_count) FILTER (NOT is_recent), 0)::BIGINT AS earlier_edits,
        recent_edits - earlier_edits AS gain
    FROM two_hours
    GROUP BY server_name, page_title
)
SELECT server_name,
    row_number() OVER (PARTITION BY server_name ORDER BY gain DESC, page_title)::INTEGER AS place,
    page_title, recent_edits, earlier_edits, gain
FROM pages
WHERE gain > 0
QUALIFY place <= 10
