WITH calendar AS (
    SELECT TIMESTAMPTZ '2024-03-04 23:50:00+00' - to_minutes(back) AS minute, back
    FROM range(1440 + 14) AS steps(back)
),
sums AS (
    SELECT minute, back, count(window_start) > 0 AS has_rows,
        coalesce(sum(bot_edits), 0)::BIGINT AS total_bot_edits,
        coalesce(sum(human_edits), 0)::BIGINT AS total_human_edits
    FROM calendar LEFT JOIN domain_history ON date_trunc('minute', window_start) = minute
    GROUP BY minute, back
)
SELECT minute AS window_start, has_rows, total_bot_edits, total_human_edits,
    sum(total_bot_edits) OVER recent / 15 AS bot_mean,
    sum(total_human_edits) OVER recent / 15 AS human_mean
FROM sums
WINDOW recent AS (ORDER BY minute ROWS 14 PRECEDING)
QUALIFY back < 1440
