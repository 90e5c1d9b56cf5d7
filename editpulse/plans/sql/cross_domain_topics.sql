SELECT date_trunc('hour', window_start) AS window_hour,
    replace(page_title, '_', ' ') AS clean_title, count(DISTINCT server_name) AS domains,
    coalesce(sum(edit_count), 0)::BIGINT AS edits, min(window_start) AS first_hot_at,
    first(server_name ORDER BY window_start, server_name) AS first_domain
FROM page_history
WHERE window_start IS NOT NULL AND server_name IS NOT NULL AND page_title <> ''
GROUP BY ALL
HAVING domains >= 2
