WITH totals AS (
    SELECT coalesce(sum(bot_edits), 0)::BIGINT AS bots, coalesce(sum(human_edits), 0)::BIGINT AS humans
    FROM domain_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 22:50:30+00'
),
pages AS (
    SELECT server_name, replace(page_title, '_', ' ') AS label,
        coalesce(sum(edit_count), 0)::BIGINT AS edits,
        row_number() OVER (
            ORDER BY sum(edit_count) DESC NULLS LAST, server_name NULLS LAST, page_title NULLS LAST
        )::INTEGER AS overall,
        row_number() OVER (
            PARTITION BY server_name ORDER BY sum(edit_count) DESC NULLS LAST, page_title NULLS LAST
        )::INTEGER AS in_domain
    FROM page_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 22:50:30+00'
    GROUP BY server_name, page_title
)
SELECT 'share' AS panel, NULL::VARCHAR AS server_name, unnest([1, 2]) AS place,
    unnest(['Bots', 'Humans']) AS label, unnest([bots, humans]) AS edits,
    unnest([bots, humans]) / nullif(bots + humans, 0) AS share
FROM totals WHERE bots > 0 OR humans > 0
UNION ALL
SELECT 'podium', server_name, overall, label, edits, NULL FROM pages WHERE overall <= 3
UNION ALL
SELECT 'leaderboard', server_name, in_domain, label, edits, NULL FROM pages WHERE in_domain <= 10
UNION ALL
SELECT 'picker', server_name, row_number() OVER (ORDER BY server_name NULLS LAST)::INTEGER,
    NULL, NULL, NULL
FROM pages WHERE in_domain = 1
