WITH hours AS (
    SELECT date_trunc('hour', window_start) AS window_hour, server_name,
        sum(coalesce(bot_edits, 0) + coalesce(human_edits, 0))::BIGINT AS edits
    FROM domain_history
    WHERE window_start IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY window_hour ORDER BY edits DESC, server_name)::INTEGER
            AS place
    FROM hours
)
SELECT ranked.window_hour, ranked.place, ranked.server_name, ranked.edits,
    earlier.place AS previous_place
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.window_hour = ranked.window_hour - INTERVAL 1 HOUR
    AND earlier.server_name IS NOT DISTINCT FROM ranked.server_name
WHERE ranked.place <= 5
