SELECT window_start, coalesce(sum(bot_edits), 0)::BIGINT AS total_bot_edits,
    coalesce(sum(human_edits), 0)::BIGINT AS total_human_edits
FROM domain_history
WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 24 HOUR
GROUP BY window_start
ORDER BY window_start
