"""Shared helpers for configuring, starting and monitoring streaming queries."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from editpulse.functions.times import format_duration
from editpulse.session import (
    SHUFFLE_PARTITIONS,
    configured,
    is_local,
    get_shuffle_partitions,
)
from editpulse.sources import storage
from editpulse.sources.segments import PARQUET_SETTINGS

# Session settings override these defaults. An existing checkpoint keeps its state store provider.
_STREAM_DEFAULTS = {
    # Per-page state can outgrow the heap; RocksDB keeps it on disk and uploads only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge locally so a hot key is shuffled as a few partial sessions instead of all its rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Both sides of a join come from one feed, so an idle side must not hold back the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    **PARQUET_SETTINGS,
}

# Target partition size for a backlog, since a task holds all groups of its partition in memory.
ROWS_PER_STATE_PARTITION = 250_000

# With more partitions than cores, most state stores on an executor are idle and must not hold
# memory. Without changelog checkpointing they flush on every commit, and they share one cache.
_MANY_STORES_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Local renames are already atomic, and the default manager spawns subprocesses for each rename.
_LOCAL_FILESYSTEM_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class BatchContext:
    """Metadata a sink needs to apply a micro-batch exactly once.

    `key` is stable across retries of a batch and unique across checkpoints, whose batch IDs all
    start at 0. `may_be_retry` is true only for the first batch after the query starts.
    """

    key: str
    may_be_retry: bool


Sink = Callable[[DataFrame, BatchContext], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an `interval`, the query processes all available data and terminates. With one, it runs
    until stopped, triggering at most one batch per interval.

    `backlog` is the approximate number of pending rows. Set it if state grows with the input, so
    that a new checkpoint gets enough partitions to bound the number of rows per task.
    """

    checkpoint: str
    interval: timedelta | None = None
    backlog: int = 0

    def branch(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one of several queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self, rows: DataFrame, sink: Sink, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `sink`."""
        writer_id = storage.get_or_store_value(
            rows.sparkSession, f"{self.checkpoint}/writer", uuid4().hex
        )
        is_first_batch = True

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal is_first_batch
            sink(
                batch_df,
                BatchContext(f"{writer_id}-{batch_id}", may_be_retry=is_first_batch),
            )
            is_first_batch = False

        writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._launch(rows.sparkSession, writer)

    def start_log(self, rows: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends each row exactly once to a Parquet directory."""
        writer = rows.writeStream.format("parquet").option("path", path)
        return self._launch(rows.sparkSession, writer)

    def wait(self, *queries: StreamingQuery) -> None:
        """Block until the job terminates, then stop all of its queries.

        Any query failure ends the job and is raised. A long-running job also ends when any query
        is stopped, since the remaining queries would silently produce incomplete output.
        """
        is_done = all if self.interval is None else any
        with stopping(queries):
            while not is_done([query.awaitTermination(0.05) for query in queries]):
                continue

    def _launch(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_duration(self.interval))
        with configured(spark, _stream_settings(spark, self.checkpoint, self.backlog)):
            return writer.option("checkpointLocation", self.checkpoint).start()


def _stream_settings(
    spark: SparkSession, checkpoint: str, backlog: int
) -> Mapping[str, str]:
    fs_defaults = (
        _LOCAL_FILESYSTEM_DEFAULTS
        if storage.is_local_filesystem(spark, checkpoint)
        else {}
    )
    base_partitions = get_state_partitions(spark)
    backlog_partitions = _count_backlog_partitions(backlog)
    defaults = {
        **_STREAM_DEFAULTS,
        **fs_defaults,
        **(_MANY_STORES_DEFAULTS if backlog_partitions > base_partitions else {}),
    }
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    return {
        **settings,
        SHUFFLE_PARTITIONS: str(max(base_partitions, backlog_partitions)),
    }


def _count_backlog_partitions(backlog: int) -> int:
    return math.ceil(backlog / ROWS_PER_STATE_PARTITION)


def backlog_read_settings(
    spark: SparkSession, backlog: int
) -> AbstractContextManager[None]:
    """Partition a backlog's input as finely as its state, since scan tasks also aggregate.

    A file stream reads its session's config on every batch, so keep this context open until the
    stream terminates.
    """
    min_partitions = max(
        spark.sparkContext.defaultParallelism, _count_backlog_partitions(backlog)
    )
    return configured(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)})


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions, normally one per core.

    A cluster uses its shuffle partition count if that is set explicitly or dynamic allocation is
    on. State partitions are never coalesced, so any beyond the core count only add files per batch.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return min(shuffle_partitions, cores)
    is_explicit = spark.conf.get(SHUFFLE_PARTITIONS, None) is not None
    has_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    # A cluster whose executors have not registered yet reports two cores.
    return (
        shuffle_partitions
        if is_explicit or has_dynamic_allocation or cores <= 2
        else cores
    )


def start_all_or_none(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start all queries or none: if one fails to start, stop those already started."""
    queries = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            queries.append(start_fn())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop all `queries` on exit, even if the block raises."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries process all available input and emit all finalized windows."""
    for query in queries:
        query.processAllAvailable()


def drain_to_log(rows: DataFrame, root: str, backlog: int = 0) -> DataFrame:
    """Append a stream's available output to a Parquet table under `root` and read it back."""
    run = StreamRun(f"{root}/checkpoint", backlog=backlog)
    run.wait(run.start_log(rows, f"{root}/rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/rows")
