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
),
hot AS (
    SELECT window_start, server_name, title AS page_title, count(*) AS edit_count
    FROM windowed
    WHERE window_end <= final_watermark AND (watermark_at IS NULL OR window_end > watermark_at)
        AND window_start >= (SELECT max(event_time) - INTERVAL 60 MINUTE FROM article_edits)
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT server_name,
    row_number() OVER (PARTITION BY server_name ORDER BY sum(edit_count) DESC, page_title)::INTEGER
        AS place,
    page_title, sum(edit_count)::BIGINT AS total_edits_hour
FROM hot
GROUP BY server_name, page_title
QUALIFY place <= 10
