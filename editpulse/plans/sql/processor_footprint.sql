WITH timed AS (
    SELECT *, date_trunc('minute', arrived_at) AS arrival_minute,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
    FROM article_edits
    WHERE event_time IS NOT NULL
),
progress AS (
    SELECT arrival_minute, count(*) AS input_rows,
        max(max(event_time)) OVER (ORDER BY arrival_minute) - INTERVAL 1 MINUTE AS mark_after
    FROM timed GROUP BY arrival_minute
),
batches AS (
    SELECT *, coalesce(lag(mark_after) OVER (ORDER BY arrival_minute), '-infinity') AS mark_before
    FROM progress
),
pages AS (
    SELECT window_end, server_name, min(arrival_minute) AS opens, count(*) AS edits
    FROM timed JOIN batches USING (arrival_minute)
    WHERE window_end > mark_before
    GROUP BY window_end, server_name, title
)
SELECT arrival_minute, input_rows,
    count(DISTINCT (window_end, server_name)) FILTER (window_end > mark_after) AS open_domain_groups,
    count(*) FILTER (window_end > mark_after) AS open_page_groups,
    count(DISTINCT (window_end, server_name)) FILTER (window_end <= mark_after)
        AS domain_rows_written,
    count(*) FILTER (window_end <= mark_after AND edits >= 2) AS page_rows_written
FROM batches LEFT JOIN pages ON opens <= arrival_minute AND window_end > mark_before
GROUP BY arrival_minute, input_rows
