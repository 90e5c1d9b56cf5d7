"""Streaming tables that are updated after every micro-batch rather than being append-only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.edits import COUNT_COLUMNS, edit_count_aggregates, sum_columns
from editpulse.functions.times import HOUR, floor_to, add_duration
from editpulse.operators import reports
from editpulse.operators.maintenance import upsert
from editpulse.operators.minutes import (
    BY_MINUTE,
    HOT_THRESHOLD,
    remove_window_offset,
    with_window_bounds,
)
from editpulse.schemas import TIMESTAMP, INT, LONG, PAGE_MINUTE, STRING, record
from editpulse.session import cached
from editpulse.sources import storage
from editpulse.sources.segments import SegmentStore
from editpulse.sources.tables import TableLayout, TimePartitionedTable
from editpulse.streaming.runtime import BatchContext, StreamRun

DOMAIN_HOURS_LAYOUT = TableLayout(
    record(
        window_hour=TIMESTAMP,
        server_name=STRING,
        total_edits=LONG,
        bot_edits=LONG,
        human_edits=LONG,
        last_arrived_at=TIMESTAMP,
        last_batch=STRING,
    ),
    cluster_by=("server_name",),
    time_column="window_hour",
)

LEADERBOARD_SCHEMA = record(
    server_name=STRING, place=INT, page_title=STRING, total_edits_hour=LONG
)
_AS_OF = "_as_of"

# Retain this many leaderboard versions so in-flight reads can finish.
_RETAINED_LEADERBOARDS = 3


class HourlyCounts:
    """Edit counts per hour and domain, including open windows and late edits.

    The table itself holds the aggregation state: each batch is merged into the affected hourly
    partitions. No edit is dropped as late, and no state accumulates in the checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = TimePartitionedTable(spark, root, DOMAIN_HOURS_LAYOUT)

    def start(self, edits: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start aggregating a stream of edits into the table."""
        return run.start(
            edits.select("server_name", "bot", "event_time", "arrived_at"), self.add
        )

    def add(self, edits: DataFrame, batch: BatchContext) -> None:
        """Upsert one batch. Each partition records its last batch, making retries idempotent."""
        valid_df = edits.filter(col("event_time").isNotNull())
        grouped = valid_df.groupBy(
            floor_to("event_time", HOUR).alias("window_hour"), "server_name"
        )
        counts = grouped.agg(
            *edit_count_aggregates(), F.max("arrived_at").alias("last_arrived_at")
        )

        def merge_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("window_hour", "server_name").agg(
                *sum_columns(*COUNT_COLUMNS),
                F.max("last_arrived_at").alias("last_arrived_at"),
                lit(batch.key).alias("last_batch"),
            )

        is_applied = (col("last_batch") == batch.key) if batch.may_be_retry else None
        upsert(self.table, counts, merge_counts, is_applied)

    def read(self) -> DataFrame:
        """Read the counts accumulated over all batches so far."""
        return self.table.read().drop("last_batch")


class PageLeaderboard:
    """Each domain's top pages over the closed minute windows in the hour before the latest edit.

    The query runs in update mode, emitting a page's per-minute count and latest event time
    whenever the count increases. Each leaderboard is published with the hot-page counts for its
    hour, and the next is computed from those plus one batch, so the cost per batch does not grow
    over time. Counts increase monotonically, so taking the maximum gives the final value and
    makes retries idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, size: int = reports.PAGES_PER_DOMAIN
    ) -> None:
        self.boards = SegmentStore(spark, f"{root}/board")
        self._size = size

    def start(self, edits: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start maintaining the leaderboard from a stream of edits."""
        page_keys = ("server_name", col("title").alias("page_title"))
        counts = (
            BY_MINUTE.watermarked(edits)
            .groupBy(BY_MINUTE.window(), *page_keys)
            .agg(
                count("*").alias("edit_count"),
                F.max("event_time").alias("last_edit_at"),
            )
        )
        return run.start(
            with_window_bounds(counts),
            lambda batch_df, _: self.advance(batch_df),
            "update",
        )

    def advance(self, counts: DataFrame) -> None:
        """Merge one batch of updated counts and publish a new leaderboard version."""
        with cached(counts):
            (latest_micros,) = counts.agg(
                F.max(unix_micros(remove_window_offset("last_edit_at")))
            ).first()
            if latest_micros is None:
                return
            latest_micros = max(
                latest_micros, int(self.boards.latest_note(_AS_OF) or latest_micros)
            )
            as_of = timestamp_micros(lit(latest_micros))
            hot_counts = counts.filter(col("edit_count") >= HOT_THRESHOLD).select(
                *PAGE_MINUTE.names
            )
            recent_counts = (
                reports.filter_recent_minutes(
                    hot_counts.union(self.running_counts()), as_of, HOUR
                )
                .groupBy("window_start", "window_end", "server_name", "page_title")
                .agg(F.max("edit_count").alias("edit_count"))
            )
            with cached(recent_counts), self.boards.publish() as staging_path:
                recent_counts.write.parquet(f"{staging_path}/counts")
                self._board_at(recent_counts, as_of).write.parquet(
                    f"{staging_path}/board"
                )
                storage.write_text_atomically(
                    counts.sparkSession, f"{staging_path}/{_AS_OF}", str(latest_micros)
                )
        self.boards.retire_own(keep=_RETAINED_LEADERBOARDS)

    def read(self) -> DataFrame:
        """Read the current leaderboard."""
        return self.boards.read_latest(LEADERBOARD_SCHEMA, "board")

    def running_counts(self) -> DataFrame:
        """Read the per-minute hot-page counts for the leaderboard's hour, including open windows."""
        return self.boards.read_latest(PAGE_MINUTE, "counts")

    def _board_at(self, recent_counts: DataFrame, as_of: Column) -> DataFrame:
        closed_windows = recent_counts.filter(
            col("window_end") <= add_duration(as_of, -BY_MINUTE.delay)
        )
        return reports.top_pages_per_domain(
            reports.page_totals(closed_windows, as_of), self._size
        )
