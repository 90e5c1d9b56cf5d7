WITH timed AS (
    SELECT date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER (
            ORDER BY floor(epoch(arrived_at) / 60) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen
    FROM article_edits
    WHERE event_time IS NOT NULL
),
losses AS (
    SELECT delay_seconds, (SELECT count(*) FROM timed) AS edits,
        (SELECT count(*) FROM timed WHERE window_end <= seen - to_seconds(delay_seconds))
            AS lost_edits
    FROM unnest([0, 30, 60, 120, 300, 900, 3600]) AS delays(delay_seconds)
)
SELECT *, lost_edits / nullif(edits, 0) AS lost_share
FROM losses
