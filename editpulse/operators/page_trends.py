"""Page activity trends, computed from the per-minute edit counts of hot pages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from editpulse.functions.edits import clean_title, has_text, sum_or_zero
from editpulse.functions.times import (
    HOUR,
    MINUTE,
    floor_to,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from editpulse.operators.minutes import HOT_THRESHOLD
from editpulse.operators.ranking import build_ranking_order, top_n_per_group
from editpulse.operators.reports import (
    PAGE_TOTAL_COLUMN,
    PAGES_PER_DOMAIN,
    PODIUM_SIZE,
    filter_recent_minutes,
)
from editpulse.operators.sequences import window_by_keys

PAGE_KEYS = ("server_name", "page_title")


def edits_per_minute(minute_counts: DataFrame) -> DataFrame:
    """Sum edits per page and `minute` index, so the time span bounds each page's window partition."""
    valid_df = minute_counts.filter(col("window_start").isNotNull())
    groups = valid_df.groupBy(
        *PAGE_KEYS, time_bucket_index("window_start", MINUTE).alias("minute")
    )
    return groups.agg(sum_or_zero("edit_count").alias("edits"))


def podium_history(
    minute_counts: DataFrame, lookback: timedelta = HOUR, top_n: int = PODIUM_SIZE
) -> DataFrame:
    """Return the `top_n` pages over a sliding `lookback` window, refreshed at every whole minute.

    Exploding each row to every refresh that includes it would multiply the table by 60. A page's
    total changes only when one of its minutes enters or leaves the window, so it is constant over
    intervals of refreshes. Among pages with the same interval, only the best `top_n` can appear
    in the result, so only those are exploded.
    """
    minute, edits = col("minute"), col("edits")
    entry_delta = struct(
        (minute + 1).alias("since"), edits.alias("edits"), lit(1).alias("minutes")
    )
    exit_delta = struct(
        (minute + 1 + lookback // MINUTE).alias("since"),
        (-edits).alias("edits"),
        lit(-1).alias("minutes"),
    )
    page_window = window_by_keys(*PAGE_KEYS).orderBy("since")
    intervals = (
        edits_per_minute(minute_counts)
        .select(*PAGE_KEYS, inline(array(entry_delta, exit_delta)))
        .select(
            *PAGE_KEYS,
            "since",
            lead("since").over(page_window).alias("until"),
            F.sum("edits").over(page_window).alias(PAGE_TOTAL_COLUMN),
            F.sum("minutes").over(page_window).alias("minutes_in_range"),
        )
        .filter((col("minutes_in_range") > 0) & (col("since") < col("until")))
    )
    order = build_ranking_order(PAGE_TOTAL_COLUMN, *PAGE_KEYS)
    refreshes = explode(sequence("since", col("until") - 1))
    candidates = top_n_per_group(intervals, ["since", "until"], order, top_n)
    top_pages = top_n_per_group(
        candidates.withColumn("refresh", refreshes), ["refresh"], order, top_n
    )
    refresh_at = time_bucket_start(col("refresh"), MINUTE).alias("refresh_at")
    return top_pages.select(refresh_at, "place", *PAGE_KEYS, PAGE_TOTAL_COLUMN)


def rising_pages(
    minute_counts: DataFrame,
    as_of: datetime,
    lookback: timedelta = HOUR,
    top_n: int = PAGES_PER_DOMAIN,
) -> DataFrame:
    """Return each domain's top pages by edit gain in the last `lookback` versus the prior period."""
    is_recent = col("window_start") >= as_of - lookback
    edits = col("edit_count")
    gains = (
        filter_recent_minutes(minute_counts, as_of, 2 * lookback)
        .groupBy(*PAGE_KEYS)
        .agg(
            sum_or_zero(when(is_recent, edits)).alias("recent_edits"),
            sum_or_zero(when(~is_recent, edits)).alias("earlier_edits"),
        )
        .withColumn("gain", col("recent_edits") - col("earlier_edits"))
        .filter(col("gain") > 0)
    )
    top_pages = top_n_per_group(
        gains, ["server_name"], build_ranking_order("gain", "page_title"), top_n
    )
    return top_pages.select(
        "server_name", "place", "page_title", "recent_edits", "earlier_edits", "gain"
    )


def decayed_scores(
    minute_counts: DataFrame, as_of: datetime, half_life: timedelta = HOUR
) -> DataFrame:
    """Score each page by its edits up to `as_of`, exponentially decayed with the given `half_life`."""
    half_lives = seconds_between("window_start", lit(as_of)) / half_life.total_seconds()
    return (
        minute_counts.filter((col("window_start") <= as_of) & (col("edit_count") > 0))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.sum(col("edit_count") * F.pow(0.5, half_lives)).alias("score"),
            F.sum("edit_count").alias("edits"),
            F.max("window_start").alias("last_hot_at"),
        )
    )


def streaks(
    minute_counts: DataFrame, min_minutes: int = 3, threshold: int = HOT_THRESHOLD
) -> DataFrame:
    """Return each page's runs of at least `min_minutes` consecutive hot minutes."""
    # Gaps and islands: minute minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(window_by_keys(*PAGE_KEYS).orderBy("minute"))
    return (
        edits_per_minute(minute_counts)
        .filter(col("edits") >= threshold)
        .withColumn("run", col("minute") - row_number)
        .groupBy(*PAGE_KEYS, "run")
        .agg(
            time_bucket_start(F.min("minute"), MINUTE).alias("streak_start"),
            time_bucket_start(F.max("minute") + 1, MINUTE).alias("streak_end"),
            count("*").alias("hot_minutes"),
            F.sum("edits").alias("edits"),
            F.max("edits").alias("peak_edits"),
        )
        .filter(col("hot_minutes") >= min_minutes)
        .drop("run")
    )


def cross_domain_topics(minute_counts: DataFrame, min_domains: int = 2) -> DataFrame:
    """Return titles that are hot on multiple domains in the same hour, with the earliest domain."""
    has_time_and_domain = (
        col("window_start").isNotNull() & col("server_name").isNotNull()
    )
    per_domain = (
        minute_counts.filter(has_time_and_domain & has_text("page_title"))
        .groupBy(
            floor_to("window_start", HOUR).alias("window_hour"),
            clean_title("page_title").alias("clean_title"),
            "server_name",
        )
        .agg(F.sum("edit_count").alias("edits"), F.min("window_start").alias("since"))
    )
    topics = per_domain.groupBy("window_hour", "clean_title").agg(
        count("*").alias("domains"),
        sum_or_zero("edits").alias("edits"),
        F.min("since").alias("first_hot_at"),
        F.min(struct("since", "server_name"))["server_name"].alias("first_domain"),
    )
    return topics.filter(col("domains") >= min_domains)
