WITH top_domains AS (
    SELECT row_number() OVER (ORDER BY sum(bot_edits) + sum(human_edits) DESC, server_name)::INTEGER
            AS place,
        server_name, coalesce(sum(bot_edits), 0)::BIGINT AS total_bot_edits,
        coalesce(sum(human_edits), 0)::BIGINT AS total_human_edits
    FROM domain_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
    GROUP BY server_name
    QUALIFY place <= 5
),
trend AS (
    SELECT window_start, coalesce(sum(bot_edits), 0)::BIGINT AS total_bot_edits,
        coalesce(sum(human_edits), 0)::BIGINT AS total_human_edits
    FROM domain_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 24 HOUR
    GROUP BY window_start
),
pages AS (
    SELECT server_name, page_title, coalesce(sum(edit_count), 0)::BIGINT AS total_edits_hour,
        row_number() OVER (ORDER BY sum(edit_count) DESC, server_name, page_title) AS overall,
        row_number() OVER (PARTITION BY server_name ORDER BY sum(edit_count) DESC, page_title)
            AS in_domain
    FROM page_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
    GROUP BY server_name, page_title
)
SELECT 'totals' AS report, NULL::TIMESTAMPTZ AS window_start, NULL::VARCHAR AS server_name,
    NULL::VARCHAR AS page_title, coalesce(sum(bot_edits), 0)::BIGINT AS total_bot_edits,
    coalesce(sum(human_edits), 0)::BIGINT AS total_human_edits, NULL::BIGINT AS total_edits_hour
FROM domain_history
WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
UNION ALL
SELECT 'top_domains', NULL, server_name, NULL, total_bot_edits, total_human_edits, NULL
FROM top_domains
UNION ALL
SELECT 'trend', window_start, NULL, NULL, total_bot_edits, total_human_edits, NULL
FROM trend
UNION ALL
SELECT 'top_pages', NULL, server_name, page_title, NULL, NULL, total_edits_hour
FROM pages
WHERE overall <= 3
UNION ALL
SELECT 'domain_pages', NULL, server_name, page_title, NULL, NULL, total_edits_hour
FROM pages
WHERE in_domain <= 10
