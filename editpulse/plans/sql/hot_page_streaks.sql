WITH hot AS (
    SELECT server_name, page_title, date_trunc('minute', window_start) AS minute,
        sum(edit_count)::BIGINT AS in_minute
    FROM page_history
    WHERE window_start IS NOT NULL
    GROUP BY ALL
    HAVING in_minute >= 2
),
marked AS (
    SELECT *,
        minute > lag(minute) OVER (PARTITION BY server_name, page_title ORDER BY minute)
            + INTERVAL 1 MINUTE AS opens
    FROM hot
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY server_name, page_title ORDER BY minute) AS run
    FROM marked
)
SELECT server_name, page_title, min(minute) AS streak_start,
    max(minute) + INTERVAL 1 MINUTE AS streak_end, count(*) AS hot_minutes,
    sum(in_minute)::BIGINT AS edits, max(in_minute) AS peak_edits
FROM numbered
GROUP BY server_name, page_title, run
HAVING count(*) >= 3
