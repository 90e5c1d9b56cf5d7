SELECT server_name, page_title, coalesce(sum(edit_count), 0)::BIGINT AS total_edits_hour
FROM page_history
WHERE window_start >= TIMESTAMPTZ '2024-03-04 23:50:30+00' - INTERVAL 60 MINUTE
GROUP BY ALL
