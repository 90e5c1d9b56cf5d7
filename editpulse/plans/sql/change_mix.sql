SELECT grouping(change_type, page_namespace, bot)::INTEGER AS rolled_up,
    change_type, page_namespace, bot, count(*) AS change_count,
    count(*) FILTER (
        contains(server_name, 'lorepedia.example') AND change_type = 'edit' AND page_namespace = 0
    ) AS kept_count,
    count(DISTINCT user_name) AS editors
FROM change_events
GROUP BY CUBE (change_type, page_namespace, bot)
HAVING count(*) > 0
