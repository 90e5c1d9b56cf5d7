WITH batched AS (
    SELECT *,
        max(event_time) OVER (
            ORDER BY floor(epoch(arrived_at) / (6 * 3600))
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 1 MINUTE AS watermark_at
    FROM article_edits
),
windowed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
    FROM batched
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, server_name, count(*) AS total_edits,
    count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
FROM windowed
WHERE window_end <= final_watermark AND (watermark_at IS NULL OR window_end > watermark_at)
GROUP BY ALL
