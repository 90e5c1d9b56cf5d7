WITH neighbours AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS gap_start, arrived_at AS gap_end
    FROM feed_lines
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    epoch_us(gap_end) // 60000000 - epoch_us(gap_start) // 60000000 - 1 AS lost_minutes
FROM neighbours
WHERE gap_seconds > 60
