WITH totals AS (
    SELECT coalesce(sum(bot_edits), 0)::BIGINT AS bots,
        coalesce(sum(human_edits), 0)::BIGINT AS humans
    FROM domain_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
)
SELECT unnest(['Bots', 'Humans']) AS editor, unnest([bots, humans]) AS edits,
    unnest([bots, humans]) / nullif(bots + humans, 0) AS share
FROM totals
WHERE bots > 0 OR humans > 0
