WITH aged AS (
    SELECT *, (epoch(TIMESTAMPTZ '2024-03-04 23:50:30+00') - epoch(window_start)) / 3600 AS age
    FROM page_history
)
SELECT server_name, page_title, sum(edit_count * pow(0.5, age)) AS score,
    sum(edit_count)::BIGINT AS edits, max(window_start) AS last_hot_at
FROM aged
WHERE age >= 0 AND edit_count > 0
GROUP BY ALL
