WITH judged AS (
    SELECT date_trunc('hour', window_start) AS window_hour,
        count(*) OVER (PARTITION BY date_trunc('hour', window_start)) AS hour_rows,
        window_start IS NULL OR window_end IS NULL AS null_window,
        NOT null_window AND (window_start <> date_trunc('minute', window_start)
            OR window_end <> window_start + INTERVAL 1 MINUTE) AS bad_window,
        total_edits IS NULL OR bot_edits IS NULL OR human_edits IS NULL AS null_count,
        NOT null_count AND (total_edits < 1 OR bot_edits < 0 OR human_edits < 0
            OR bot_edits + human_edits > total_edits) AS bad_count,
        row_number() OVER (
            PARTITION BY window_start, window_end, server_name, total_edits, bot_edits, human_edits
        ) > 1 AS repeated
    FROM domain_history
)
SELECT window_hour, fault, count(*) AS faulty_rows, hour_rows
FROM judged UNPIVOT (found FOR fault IN (null_window, bad_window, null_count, bad_count, repeated))
WHERE found
GROUP BY ALL
