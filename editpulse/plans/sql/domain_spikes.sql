WITH minutes AS (
    SELECT date_trunc('minute', window_start) AS minute, server_name,
        coalesce(sum(total_edits), 0)::BIGINT AS edits
    FROM domain_history
    WHERE window_start IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT *, coalesce(sum(edits) OVER hour_before, 0) AS total,
        60 * coalesce(sum(edits::HUGEINT * edits) OVER hour_before, 0) - total * total AS spread
    FROM minutes
    WINDOW hour_before AS (
        PARTITION BY server_name ORDER BY minute
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT minute AS window_start, server_name, edits, total / 60 AS baseline_mean,
    sqrt(spread) / 60 AS baseline_sd
FROM baselines
WHERE edits >= 10 AND 60 * edits > total
    AND (60 * edits - total) * (60 * edits - total) > 16 * spread
