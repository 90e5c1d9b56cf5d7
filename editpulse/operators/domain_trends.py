"""Domain activity over time, computed from edit counts per minute and domain.

Stored rows may repeat and one minute may span many rows, so every operator aggregates them first.
Window partitions then hold at most one row per minute, regardless of a domain's edit volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    grouping,
    lit,
    nullifzero,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from editpulse.functions.edits import COUNT_COLUMNS, sum_or_zero, sum_columns
from editpulse.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    floor_to,
    hour_of_day,
    time_bucket_index,
    time_bucket_start,
)
from editpulse.operators.hot_keys import NUM_SALT_BUCKETS
from editpulse.operators.ranking import build_ranking_order, top_n_per_group
from editpulse.operators.reports import EDITOR_TOTAL_COLUMNS, TOP_DOMAINS
from editpulse.sources.workspace import Workspace


def _drop_null_windows(domain_minutes: DataFrame) -> DataFrame:
    return domain_minutes.filter(col("window_start").isNotNull())


def _sum_edits_per_minute(domain_minutes: DataFrame) -> DataFrame:
    grouped = _drop_null_windows(domain_minutes).groupBy(
        "server_name", time_bucket_index("window_start", MINUTE).alias("minute")
    )
    return grouped.agg(sum_or_zero("total_edits").alias("edits"))


def rollup(domain_minutes: DataFrame) -> DataFrame:
    """Compute hourly and daily totals, active minutes and peak rate, per domain and overall."""
    scope = when(grouping("server_name") == 1, "all").otherwise("domain")
    per_minute = (
        _drop_null_windows(domain_minutes)
        .withColumn("minute", floor_to("window_start", MINUTE))
        .groupingSets([["minute", "server_name"], ["minute"]], "minute", "server_name")
        .agg(scope.alias("scope"), *sum_columns(*COUNT_COLUMNS))
        .withColumns({"hour": floor_to("minute", HOUR), "day": floor_to("minute", DAY)})
    )
    group_keys = ["scope", "server_name", "day"]
    period = when(grouping("hour") == 1, "day").otherwise("hour")
    per_period = per_minute.groupingSets(
        [[*group_keys, "hour"], group_keys], *group_keys, "hour"
    ).agg(
        period.alias("period"),
        *sum_columns(*COUNT_COLUMNS),
        count("*").alias("active_minutes"),
        F.max("total_edits").alias("peak_minute_edits"),
    )
    return per_period.select(
        concat_ws("_", "period", "scope").alias("grain"),
        coalesce("hour", "day").alias("period_start"),
        "server_name",
        *COUNT_COLUMNS,
        "active_minutes",
        "peak_minute_edits",
    )


def smoothed_trend(
    domain_minutes: DataFrame,
    as_of: datetime,
    lookback: timedelta = DAY,
    window_minutes: int = 15,
) -> DataFrame:
    """Return zero-filled bot and human edits per minute over `lookback`, with moving averages."""
    first_minute = -((EPOCH - (as_of - lookback)) // MINUTE)
    last_minute = (as_of - EPOCH) // MINUTE
    scan_start = EPOCH + (first_minute - window_minutes + 1) * MINUTE
    scan_end = EPOCH + (last_minute + 1) * MINUTE
    per_minute = (
        domain_minutes.filter(
            (col("window_start") >= scan_start) & (col("window_start") < scan_end)
        )
        .groupBy(time_bucket_index("window_start", MINUTE).alias("source"))
        .agg(*sum_columns("bot_edits", "human_edits"))
    )
    # Explode each source minute into every moving-average window that it contributes to.
    source_minute = col("source")
    minute = col("minute")
    exploded = per_minute.withColumn(
        "minute", explode(sequence(source_minute, source_minute + window_minutes - 1))
    )
    time_spine = domain_minutes.sparkSession.range(
        first_minute, last_minute + 1, numPartitions=1
    ).toDF("minute")
    is_source_minute = source_minute.eqNullSafe(minute)
    return (
        exploded.filter(minute.between(first_minute, last_minute))
        .unionByName(time_spine, allowMissingColumns=True)
        .groupBy(time_bucket_start(minute, MINUTE).alias("window_start"))
        .agg(
            bool_or(is_source_minute).alias("has_rows"),
            sum_or_zero(when(is_source_minute, col("bot_edits"))).alias(
                EDITOR_TOTAL_COLUMNS[0]
            ),
            sum_or_zero(when(is_source_minute, col("human_edits"))).alias(
                EDITOR_TOTAL_COLUMNS[1]
            ),
            (sum_or_zero("bot_edits") / window_minutes).alias("bot_mean"),
            (sum_or_zero("human_edits") / window_minutes).alias("human_mean"),
        )
    )


def rank_history(domain_minutes: DataFrame, top_n: int = TOP_DOMAINS) -> DataFrame:
    """Return each hour's top domains by edit count, with their rank in the previous hour.

    The previous rank may fall outside `top_n`. It is computed by counting the domains that ranked
    higher, so no task has to sort all domains for an hour.
    """
    grouped = _drop_null_windows(domain_minutes).groupBy(
        time_bucket_index("window_start", HOUR).alias("hour"), "server_name"
    )
    per_hour = grouped.agg(
        (sum_or_zero("bot_edits") + sum_or_zero("human_edits")).alias("edits")
    )
    per_hour = Workspace(domain_minutes.sparkSession, "domain-hours").save(per_hour)
    top_domains = top_n_per_group(
        per_hour, ["hour"], build_ranking_order("edits", "server_name"), top_n
    )

    domain = col("server_name")
    sort_key = struct(-col("edits"), domain.isNull(), domain)
    previous_hour = per_hour.select(
        (col("hour") + 1).alias("next_hour"), sort_key.alias("standing")
    )
    is_next_hour = col("hour") == col("next_hour")
    is_same_domain = domain.eqNullSafe(col("standing.server_name"))
    top_domains = top_domains.join(
        previous_hour, is_next_hour & is_same_domain, "left"
    ).select(*top_domains.columns, col("standing").alias("own_standing"))
    # Salt the join: hash each hour's rows into buckets and replicate its few top domains to each.
    replicated = top_domains.withColumn(
        "lane", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    join_condition = is_next_hour & (
        col("lane") == pmod(F.hash("standing"), lit(NUM_SALT_BUCKETS))
    )
    ranked_at_or_above = replicated.join(previous_hour, join_condition).filter(
        "standing <= own_standing"
    )
    return (
        top_domains.unionByName(ranked_at_or_above, allowMissingColumns=True)
        .groupBy(
            time_bucket_start(col("hour"), HOUR).alias("window_hour"),
            "place",
            domain,
            "edits",
        )
        .agg(nullifzero(count("standing")).cast("int").alias("previous_place"))
    )


def spikes(
    domain_minutes: DataFrame,
    baseline_minutes: int = 60,
    z_threshold: int = 4,
    min_edits: int = 10,
) -> DataFrame:
    """Find minutes with edits more than `z_threshold` standard deviations above the trailing mean.

    Missing minutes count as 0. The comparison is rearranged to use integer arithmetic, so
    floating-point error never flags a minute that is exactly at the threshold.
    """
    time_window = Window.partitionBy("server_name").orderBy("minute")

    def sum_over_baseline(value: Column) -> Column:
        # Two running sums cost O(1) per row; a sliding frame would cost O(baseline_minutes).
        preceding = time_window.rangeBetween(Window.unboundedPreceding, -1)
        before_baseline = time_window.rangeBetween(
            Window.unboundedPreceding, -baseline_minutes - 1
        )
        return zeroifnull(F.sum(value).over(preceding)) - zeroifnull(
            F.sum(value).over(before_baseline)
        )

    edits = col("edits").cast("decimal(19, 0)")
    candidates = (
        _sum_edits_per_minute(domain_minutes)
        .withColumns(
            {
                "sum": sum_over_baseline(col("edits")),
                "squares": sum_over_baseline(edits * edits),
            }
        )
        .filter(col("edits") >= min_edits)
    )
    baseline_total = col("sum").cast("decimal(19, 0)")
    scaled_deviation = edits * baseline_minutes - baseline_total
    scaled_variance = (
        col("squares") * baseline_minutes - baseline_total * baseline_total
    )
    return candidates.filter(
        (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    ).select(
        time_bucket_start(col("minute"), MINUTE).alias("window_start"),
        "server_name",
        "edits",
        (col("sum") / baseline_minutes).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
    )


def surge_thresholds(domain_minutes: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute each domain's nearest-rank `percentile` of edits per minute, over stored minutes."""
    domain_window = Window.partitionBy("server_name")
    cumulative_count = F.sum("count").over(domain_window.orderBy("edits"))
    return (
        _sum_edits_per_minute(domain_minutes)
        .groupBy("server_name", "edits")
        .count()
        .withColumn(
            "covers",
            cumulative_count * 100 >= F.sum("count").over(domain_window) * percentile,
        )
        .filter("covers")
        .groupBy("server_name")
        .agg(F.min("edits").alias("threshold"))
    )


def bot_share_by_hour(domain_minutes: DataFrame) -> DataFrame:
    """Compute each domain's share of bot edits by hour of day and across all hours."""
    hour = hour_of_day("window_start").alias("hour_of_day")
    per_hour = (
        _drop_null_windows(domain_minutes)
        .groupBy("server_name", hour)
        .agg(*sum_columns("bot_edits", "human_edits"))
    )
    bot_edits = col("bot_edits")
    classified_edits = col("bot_edits") + col("human_edits")
    domain_window = Window.partitionBy("server_name")
    return per_hour.withColumns(
        {
            "bot_share": try_divide(bot_edits, classified_edits),
            "domain_bot_share": try_divide(
                F.sum(bot_edits).over(domain_window),
                F.sum(classified_edits).over(domain_window),
            ),
        }
    )
