SELECT window_start, max(window_end) AS window_end, server_name, page_title,
    coalesce(sum(edit_count) FILTER (nth_copy = 1), 0)::BIGINT AS edit_count,
    count(*) AS stored_rows, count(*) FILTER (nth_copy > 1) AS retried_rows
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY window_start, window_end, server_name, page_title, edit_count
        ) AS nth_copy
    FROM page_history
)
GROUP BY window_start, server_name, page_title
