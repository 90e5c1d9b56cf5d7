WITH both_sides AS (
    SELECT window_start, server_name, total_edits, bot_edits, human_edits, false AS is_new
    FROM domain_history
    UNION ALL
    SELECT date_trunc('minute', event_time), server_name, 1, bot::INTEGER, (NOT bot)::INTEGER, true
    FROM article_edits
    WHERE event_time IS NOT NULL
)
SELECT window_start, server_name, coalesce(sum(total_edits), 0)::BIGINT AS total_edits,
    coalesce(sum(bot_edits), 0)::BIGINT AS bot_edits,
    coalesce(sum(human_edits), 0)::BIGINT AS human_edits,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM both_sides
GROUP BY window_start, server_name
