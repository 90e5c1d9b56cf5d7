WITH placed AS (
    SELECT *, unnest(['hour_domain', 'hour_all', 'day_domain', 'day_all']) AS grain
    FROM domain_history
    WHERE window_start IS NOT NULL
),
minutes AS (
    SELECT grain, date_trunc(split_part(grain, '_', 1), window_start) AS period_start,
        if(ends_with(grain, 'domain'), server_name, NULL) AS domain,
        date_trunc('minute', window_start) AS minute,
        coalesce(sum(total_edits), 0)::BIGINT AS total, sum(bot_edits) AS bots,
        sum(human_edits) AS humans
    FROM placed
    GROUP BY ALL
)
SELECT grain, period_start, domain AS server_name, sum(total)::BIGINT AS total_edits,
    coalesce(sum(bots), 0)::BIGINT AS bot_edits, coalesce(sum(humans), 0)::BIGINT AS human_edits,
    count(*) AS active_minutes, max(total) AS peak_minute_edits
FROM minutes
GROUP BY ALL
