SELECT row_number() OVER (ORDER BY sum(bot_edits) + sum(human_edits) DESC, server_name)::INTEGER
        AS place,
    server_name, coalesce(sum(bot_edits), 0)::BIGINT AS total_bot_edits,
    coalesce(sum(human_edits), 0)::BIGINT AS total_human_edits
FROM domain_history
WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
GROUP BY server_name
QUALIFY place <= 5
