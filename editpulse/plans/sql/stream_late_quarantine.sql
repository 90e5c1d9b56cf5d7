WITH batched AS (
    SELECT *,
        max(event_time) OVER (
            ORDER BY floor(epoch(arrived_at) / (6 * 3600))
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 1 MINUTE AS watermark_at
    FROM article_edits
)
SELECT edit_id, server_name, title, bot, event_time, arrived_at, watermark_at
FROM batched
WHERE date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark_at
