"""Streaming jobs that quarantine late edits and edits with invalid timestamps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from editpulse import schemas
from editpulse.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_to,
    to_micros,
    add_duration,
    time_bucket_index,
)
from editpulse.operators.ingest import with_event_columns, with_event_time
from editpulse.operators.minutes import BY_MINUTE, Windowing, domain_minutes
from editpulse.sources import storage
from editpulse.sources.segments import SegmentStore
from editpulse.streaming.processor import MinuteSink, start_appending, start_processor
from editpulse.streaming.runtime import BatchContext, StreamRun, stopping

_ROUTED_EDIT = schemas.record(
    schemas.EDIT, watermark_at=schemas.TIMESTAMP, route=schemas.STRING
)
_NEXT_WATERMARK = "_next_watermark"


def invalid_timestamp_reason(
    max_ahead: timedelta = MINUTE, max_behind: timedelta = 3 * DAY
) -> Column:
    """Validate `epoch_seconds` against arrival time. Return the failure reason, or null if valid."""
    event_seconds = col("epoch_seconds")
    arrival_seconds = time_bucket_index("arrived_at", SECOND)
    return (
        when(event_seconds.isNull(), "missing")
        .when(event_seconds > arrival_seconds + max_ahead // SECOND, "future")
        .when(event_seconds < arrival_seconds - max_behind // SECOND, "too old")
    )


def run_clock_guard(
    changes: DataFrame, table: MinuteSink, quarantine_path: str, run: StreamRun
) -> None:
    """Aggregate changes with valid timestamps into `table` and quarantine the rest.

    A single far-future timestamp would advance the watermark past all real edits, which would
    then be dropped as late. Timestamps are therefore validated before watermarking.
    """
    checked_df = changes.withColumn("reason", invalid_timestamp_reason())
    valid_df = with_event_time(checked_df.filter(col("reason").isNull()))
    invalid_df = checked_df.filter(col("reason").isNotNull())
    with stopping(
        [run.branch("quarantine").start_log(invalid_df, quarantine_path)]
    ) as queries:
        run.wait(
            *queries,
            start_appending(domain_minutes(valid_df), table, run.branch("domain")),
        )


def run_guarded_processor(
    messages: DataFrame,
    domain_table: MinuteSink,
    page_table: MinuteSink,
    quarantine_path: str,
    run: StreamRun,
    window_config: Windowing = BY_MINUTE,
) -> None:
    """Run the processor on messages with valid timestamps and quarantine the rest intact."""
    parsed_df = with_event_columns(messages, col("msg_value"), ("epoch_seconds",))
    checked_df = parsed_df.select(
        *messages.columns, invalid_timestamp_reason().alias("reason")
    )
    valid_df = checked_df.filter(col("reason").isNull()).drop("reason")
    invalid_df = checked_df.filter(col("reason").isNotNull())
    with stopping(
        [run.branch("quarantine").start_log(invalid_df, quarantine_path)]
    ) as queries:
        run.wait(
            *queries,
            *start_processor(valid_df, domain_table, page_table, run, window_config),
        )


class LateEditRouter:
    """Routes each edit to the on-time output, or to quarantine if its window has closed.

    Spark drops late rows without exposing them, so the router tracks the watermark itself. Both
    outputs of a batch and the next watermark are published atomically, giving exactly-once
    results across retries and restarts.
    """

    def __init__(
        self, spark: SparkSession, root: str, window_config: Windowing = BY_MINUTE
    ) -> None:
        self._batches = SegmentStore(spark, root)
        self._windowing = window_config

    def start(self, edits: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start routing a stream of edits."""
        return run.start(edits, self.route)

    def route(self, edits: DataFrame, batch: BatchContext) -> None:
        """Write one batch to the `late` and `on_time` partitions in a single pass."""
        if batch.may_be_retry and self._batches.holds(batch.key):
            return
        stored_watermark = self._batches.latest_note(_NEXT_WATERMARK)
        watermark = lit(int(stored_watermark) if stored_watermark else None).cast(
            "long"
        )
        length = self._windowing.length
        delay = self._windowing.delay
        is_late = add_duration(floor_to("event_time", length), length) <= col(
            "watermark_at"
        )
        next_watermark = greatest(
            watermark, F.max(unix_micros("event_time")) - to_micros(delay)
        )

        observation = Observation()
        with self._batches.publish(batch.key) as staging_path:
            (
                edits.observe(
                    observation, next_watermark.cast("string").alias("watermark")
                )
                .withColumn("watermark_at", timestamp_micros(watermark))
                .withColumn("route", when(is_late, "late").otherwise("on_time"))
                .write.parquet(staging_path, partitionBy="route")
            )
            watermark_text = observation.get["watermark"] or ""
            storage.write_text_atomically(
                edits.sparkSession, f"{staging_path}/{_NEXT_WATERMARK}", watermark_text
            )

    def late(self) -> DataFrame:
        """Return the quarantined late edits, each with the watermark in effect for its batch."""
        return self._routed("late")

    def on_time(self) -> DataFrame:
        """Return the edits routed as on time."""
        return self._routed("on_time").drop("watermark_at")

    def _routed(self, route: str) -> DataFrame:
        return (
            self._batches.read_all(_ROUTED_EDIT)
            .filter(col("route") == route)
            .drop("route")
        )
