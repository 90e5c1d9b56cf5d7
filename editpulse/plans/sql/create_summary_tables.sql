WITH stored AS (
    SELECT 'domain' AS summary, window_start, server_name, total_edits AS edits FROM domain_history
    UNION ALL
    SELECT 'page', window_start, server_name, edit_count FROM page_history
)
SELECT summary, date_trunc('hour', window_start) AS window_hour, count(*) AS row_count,
    count(DISTINCT server_name) AS domains, coalesce(sum(edits), 0)::BIGINT AS edits
FROM stored
GROUP BY ALL
