"""Replay archived rows as a stream, in the micro-batches in which they arrived.

Which rows a stream drops as late depends on batch boundaries, so reading an archive in a single
batch cannot reproduce the behavior of the live job.
"""

from collections.abc import Callable
from contextlib import closing
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.times import time_bucket_index
from editpulse.sources import storage
from editpulse.sources.workspace import Workspace
from editpulse.streaming.runtime import StreamRun, process_all_available, stopping

_BATCH_COLUMN = "replay_batch"


class Replay:
    """Partitions an archive into numbered batches and delivers them to a file stream.

    The archive is partitioned in one parallel pass. Each batch is then delivered by renaming its
    directory, so the stream sees all of its files at once.
    """

    def __init__(
        self, archive: DataFrame, batch_number: Column, workspace: Workspace
    ) -> None:
        self._spark = archive.sparkSession
        self._schema = archive.schema
        self._workspace = workspace
        self._waiting = workspace.path("replay/waiting")
        self._delivered = workspace.path("replay/delivered")
        archive.withColumn(_BATCH_COLUMN, batch_number).write.parquet(
            self._waiting, partitionBy=_BATCH_COLUMN
        )
        storage.make_dirs(self._spark, self._delivered)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._delivered)

    def deliver_next(self) -> bool:
        """Deliver the lowest-numbered pending batch, or return False if none remain."""
        pending = storage.list_child_names(
            self._spark, self._waiting, f"{_BATCH_COLUMN}="
        )
        if pending:
            next_batch = min(pending, key=lambda name: int(name.partition("=")[2]))
            storage.rename(
                self._spark,
                f"{self._waiting}/{next_batch}",
                f"{self._delivered}/{next_batch}",
            )
        return bool(pending)

    def close(self) -> None:
        """Delete the staged copy of the archive."""
        self._workspace.remove(self._workspace.path("replay"))


def replay_by_arrival(
    archive: DataFrame,
    batch_interval: timedelta,
    workspace: Workspace,
    start_query: Callable[[DataFrame, StreamRun], StreamingQuery],
) -> None:
    """Feed a running query one batch per `batch_interval` of `arrived_at`, oldest first."""
    replay = Replay(archive, time_bucket_index("arrived_at", batch_interval), workspace)
    run = StreamRun(workspace.path("checkpoint"), interval=timedelta(0))
    with closing(replay), stopping([start_query(replay.stream(), run)]) as queries:
        while replay.deliver_next():
            process_all_available(queries)
