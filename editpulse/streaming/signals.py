"""Real-time signals over a stream of edits. Each emits a row once and then evicts its state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_interval,
    pmod,
    sequence,
    session_window,
    timestamp_seconds,
    unix_seconds,
    window,
)

from editpulse.functions.edits import (
    COUNT_COLUMNS,
    CREATION_TYPE,
    EDIT_TYPE,
    SITE_FAMILY,
    edit_count_aggregates,
    has_text,
    is_article_change,
    sum_columns,
)
from editpulse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    format_duration,
    add_duration,
    time_bucket_index,
)
from editpulse.operators.minutes import (
    BY_MINUTE,
    domain_minutes,
    remove_window_offset,
    with_window_bounds,
)

# Larger timestamps are assumed to be in another unit, such as milliseconds.
LAST_PLAUSIBLE_EPOCH_SECOND = 4_000_000_000

# Within a time bucket, each page's edits are salted across this many state keys.
JOIN_SALT_BUCKETS = 8


def rolling_editor_totals(
    edits: DataFrame, window_duration: timedelta = HOUR
) -> DataFrame:
    """Count total, bot and human edits in windows of `window_duration` that slide every minute.

    Edits are pre-aggregated per minute, so the sliding windows replicate one row per minute
    instead of every edit.
    """
    minute_counts = (
        BY_MINUTE.watermarked(edits)
        .groupBy(BY_MINUTE.window())
        .agg(*edit_count_aggregates())
    )
    sliding_window = window(
        "window", format_duration(window_duration), format_duration(BY_MINUTE.length)
    )
    return with_window_bounds(
        minute_counts.groupBy(sliding_window).agg(*sum_columns(*COUNT_COLUMNS))
    )


def _sessionize_edits(edits: DataFrame, gap: timedelta, *keys: str) -> DataFrame:
    session = session_window("event_time", format_duration(gap))
    return (
        BY_MINUTE.watermarked(edits)
        .groupBy(session, *keys)
        .agg(*edit_count_aggregates("edits"))
    )


def page_bursts(
    edits: DataFrame, gap: timedelta = 5 * MINUTE, min_edits: int = 5
) -> DataFrame:
    """Return per-page sessions with at least `min_edits` edits and no pause longer than `gap`."""
    sessions = _sessionize_edits(edits, gap, "server_name", "title")
    return sessions.filter(col("edits") >= min_edits).select(
        "server_name",
        col("title").alias("page_title"),
        remove_window_offset("session_window.start").alias("burst_start"),
        remove_window_offset("session_window.end").alias("burst_end"),
        "edits",
        "bot_edits",
        "human_edits",
    )


def domain_silences(
    edits: DataFrame, idle_timeout: timedelta = 30 * MINUTE
) -> DataFrame:
    """Emit an alert each time a domain has no edits for longer than `idle_timeout`.

    An alert fires when a session window closes. All domains share the watermark that closes
    sessions, so a domain that never becomes active again is still reported.
    """
    return _sessionize_edits(edits, idle_timeout, "server_name").select(
        "server_name",
        add_duration(remove_window_offset("session_window.end"), -idle_timeout).alias(
            "last_edit_at"
        ),
        remove_window_offset("session_window.end").alias("alert_at"),
    )


def surge_alerts(edits: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return finalized minutes in which a domain exceeds its `threshold` from a static table."""
    counts = domain_minutes(edits).withColumnRenamed("total_edits", "edits")
    # Use a null-safe join: plain equality would let Catalyst filter out edits with a null domain
    # before their event times advance the watermark.
    domain_thresholds = thresholds.filter(col("server_name").isNotNull()).toDF(
        "domain", "threshold"
    )
    joined = counts.join(
        domain_thresholds, col("server_name").eqNullSafe(col("domain"))
    )
    alerts = joined.filter(col("edits") > col("threshold"))
    return alerts.select("window_start", "server_name", "edits", "threshold")


def new_page_edits(
    changes: DataFrame, max_delay: timedelta = HOUR, site_family: str = SITE_FAMILY
) -> DataFrame:
    """Join each article creation to the edits of that article that follow within `max_delay`.

    The join key includes a time bucket and a salt, and each creation is replicated to every key it
    can match. This reduces skew by spreading a hot page's edits over several tasks in every batch.
    """

    def select_changes(
        change_type: str, time_column: str, *columns: Column | str
    ) -> DataFrame:
        seconds = col("epoch_seconds")
        filtered = changes.filter(
            is_article_change(change_type, site_family)
            & has_text("title")
            & seconds.between(0, LAST_PLAUSIBLE_EPOCH_SECOND)
        )
        event_time = timestamp_seconds(seconds).alias(time_column)
        return BY_MINUTE.watermarked(
            filtered.select("server_name", "title", event_time, *columns), time_column
        )

    created = col("created")
    edited = col("edited")
    deadline = created + make_interval(secs=lit(max_delay // SECOND))
    creations = select_changes(
        CREATION_TYPE, "created", col("change_id").alias("creation_id")
    )
    edits = select_changes(
        EDIT_TYPE, "edited", col("change_id").alias("edit_id"), "bot"
    )
    time_buckets = sequence(
        time_bucket_index(created, max_delay), time_bucket_index(deadline, max_delay)
    )
    salts = sequence(lit(0), lit(JOIN_SALT_BUCKETS - 1))
    salted_creations = creations.withColumn("slice", explode(time_buckets)).withColumn(
        "lane", explode(salts)
    )
    edit_keys = {
        "slice": time_bucket_index(edited, max_delay),
        "lane": pmod(F.hash("edit_id"), JOIN_SALT_BUCKETS),
    }
    pairs = salted_creations.join(
        edits.withColumns(edit_keys), ["server_name", "title", *edit_keys]
    )
    return pairs.filter(edited.between(created, deadline)).select(
        "server_name",
        "title",
        "creation_id",
        "edit_id",
        remove_window_offset(created).alias("created_at"),
        (unix_seconds(edited) - unix_seconds(created)).alias("seconds_after"),
        "bot",
    )
