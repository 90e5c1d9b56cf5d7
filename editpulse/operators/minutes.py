"""Per-minute domain and page counts used by every report, for both batch and streaming input."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    try_add,
    unix_micros,
    window_time,
)

from editpulse.functions.edits import edit_count_aggregates
from editpulse.functions.times import (
    DAY,
    MINUTE,
    format_duration,
    to_micros,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)

# Minimum edits within one minute for a page to count as hot.
HOT_THRESHOLD = 2

# A new stream's watermark starts at 1970 and would drop all earlier edits, so event times are shifted
# forward about 5,900 years before windowing. The offset is a multiple of all common window lengths.
_WINDOW_TIME_OFFSET = 2_162_160 * DAY


@dataclass(frozen=True)
class Windowing:
    """Window length and watermark delay for late-arriving data."""

    length: timedelta = MINUTE
    delay: timedelta = MINUTE

    def window(self) -> Column:
        """Return the tumbling window over `event_time`. Rows with a null time are excluded."""
        return F.window("event_time", format_duration(self.length))

    def watermarked(
        self, edits: DataFrame, time_column: str = "event_time"
    ) -> DataFrame:
        """Add a watermark so a stream can finalize windows and evict their state.

        This shifts `time_column` by the window offset, which `remove_window_offset` reverses.
        """
        shifted_time = timestamp_micros(
            try_add(unix_micros(time_column), lit(to_micros(_WINDOW_TIME_OFFSET)))
        )
        return edits.withColumn(time_column, shifted_time).withWatermark(
            time_column, format_duration(self.delay)
        )

    def count(self, edits: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the `count` of edits with a non-null event time per `window` and `keys`."""
        edits = self.watermarked(edits)
        if edits.isStreaming:
            return edits.groupBy(self.window(), *keys).count()
        # Batch input has no windows to finalize, so shuffle the window index and add bounds afterwards.
        window_index = time_bucket_index("event_time", self.length).alias("window")
        counts = edits.dropna(subset="event_time").groupBy(*keys, window_index).count()
        start, end = (
            time_bucket_start(col("window") + step, self.length) for step in (0, 1)
        )
        return counts.withColumn(
            "window", struct(start.alias("start"), end.alias("end"))
        )


BY_MINUTE = Windowing()


def remove_window_offset(shifted_time: Column | str) -> Column:
    """Convert a timestamp shifted by the window offset back to actual event time."""
    return add_duration(shifted_time, -_WINDOW_TIME_OFFSET)


def with_window_bounds(counts: DataFrame) -> DataFrame:
    """Replace the `window` struct with leading `window_start` and `window_end` columns."""
    start = remove_window_offset("window.start")
    end = remove_window_offset("window.end")
    return counts.select(
        start.alias("window_start"), end.alias("window_end"), "*"
    ).drop("window")


def domain_minutes(edits: DataFrame, windowing: Windowing = BY_MINUTE) -> DataFrame:
    """Count total, bot and human edits per window and domain."""
    groups = windowing.watermarked(edits).groupBy(windowing.window(), "server_name")
    return with_window_bounds(groups.agg(*edit_count_aggregates()))


def page_minutes(
    edits: DataFrame, windowing: Windowing = BY_MINUTE, threshold: int = HOT_THRESHOLD
) -> DataFrame:
    """Count edits per window and page, and keep the pages that reach `threshold` in a window."""
    page_keys = ("server_name", col("title").alias("page_title"))
    counts = windowing.count(edits, *page_keys).withColumnRenamed("count", "edit_count")
    return with_window_bounds(counts.filter(col("edit_count") >= threshold))


def distinct_edits(edits: DataFrame, windowing: Windowing = BY_MINUTE) -> DataFrame:
    """Deduplicate edits, dropping null event times. A stream emits each when its window closes.

    Uses a windowed aggregation rather than `dropDuplicates`, which on a stream
    would shuffle every duplicate of an edit to a single task.
    """
    dedup_keys = ("server_name", "title", "edit_id")
    # Use an integer, because a streaming aggregation allows only one event-time column: the window.
    micros = unix_micros("event_time").alias("micros")
    windowed = windowing.watermarked(edits).select(
        *dedup_keys, micros, windowing.window()
    )
    # `window_time` is enough to finalize a window, and is cheaper to shuffle than both bounds.
    with_window_time = windowed.withColumn("last_instant", window_time("window"))
    deduplicated = with_window_time.groupBy(
        *dedup_keys, "micros", "last_instant"
    ).count()
    return deduplicated.select(
        *dedup_keys,
        remove_window_offset(timestamp_micros("micros")).alias("event_time"),
    )


def union_summaries(domain_df: DataFrame, page_df: DataFrame) -> DataFrame:
    """Union both summary tables into a common schema, with `summary` identifying the source."""
    domains = domain_df.withColumns(
        {"summary": lit("domain"), "edits": col("total_edits")}
    )
    pages = page_df.withColumns({"summary": lit("page"), "edits": col("edit_count")})
    return domains.unionByName(pages, allowMissingColumns=True).select(
        "summary",
        "window_start",
        "window_end",
        "server_name",
        "page_title",
        "edits",
        "bot_edits",
        "human_edits",
    )
