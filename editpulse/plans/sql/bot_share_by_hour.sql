WITH hours AS (
    SELECT server_name, hour(window_start)::INTEGER AS hour_of_day,
        coalesce(sum(bot_edits), 0)::BIGINT AS bot_edits,
        coalesce(sum(human_edits), 0)::BIGINT AS human_edits
    FROM domain_history
    WHERE window_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, bot_edits / nullif(bot_edits + human_edits, 0) AS bot_share,
    sum(bot_edits) OVER all_day / nullif(sum(bot_edits + human_edits) OVER all_day, 0)
        AS domain_bot_share
FROM hours
WINDOW all_day AS (PARTITION BY server_name)
