WITH pages AS (
    SELECT server_name, page_title, coalesce(sum(edit_count), 0)::BIGINT AS total_edits_hour,
        row_number() OVER (ORDER BY sum(edit_count) DESC, server_name, page_title) AS overall,
        row_number() OVER (PARTITION BY server_name ORDER BY sum(edit_count) DESC, page_title)
            AS in_domain
    FROM page_history
    WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
    GROUP BY server_name, page_title
)
SELECT in_domain::INTEGER AS place, replace(page_title, '_', ' ') AS clean_title, total_edits_hour
FROM pages
WHERE server_name = 'avo.lorepedia.example' AND in_domain <= 10
ORDER BY place DESC
