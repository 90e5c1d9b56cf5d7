WITH pages AS (
    SELECT window_start, server_name, coalesce(sum(edit_count), 0)::BIGINT AS page_edits
    FROM page_history
    WHERE window_start IS NOT NULL
    GROUP BY ALL
),
domains AS (
    SELECT window_start, server_name, coalesce(sum(total_edits), 0)::BIGINT AS domain_edits
    FROM domain_history
    GROUP BY ALL
)
SELECT pages.*, domain_edits, if(domain_edits IS NULL, 'missing', 'exceeds') AS problem
FROM pages LEFT JOIN domains
    ON pages.window_start = domains.window_start
    AND pages.server_name IS NOT DISTINCT FROM domains.server_name
WHERE domain_edits IS NULL OR page_edits > domain_edits
