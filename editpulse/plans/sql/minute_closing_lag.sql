WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS window_start, count(*) AS edits
    FROM article_edits
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
closings AS (
    SELECT *, (
        SELECT min(arrived_at)
        FROM article_edits
        WHERE event_time >= window_start + INTERVAL 2 MINUTE
    ) AS closed_at
    FROM minutes
)
SELECT *, (epoch_us(closed_at) - epoch_us(window_start + INTERVAL 1 MINUTE)) / 1e6 AS lag_seconds
FROM closings
