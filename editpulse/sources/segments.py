"""Atomic output: write to a staging directory, then publish it with a rename."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from editpulse.session import configured
from editpulse.sources import storage

log = logging.getLogger(__name__)

# Spark's default Parquet timestamp type, INT96, has no statistics for data skipping.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SEGMENT_COLUMN = "segment"
_PREFIX = f"{SEGMENT_COLUMN}="
_VERSION = "version"
_DIGITS = 10


class SegmentStore:
    """A store of numbered subdirectories, each staged under a hidden name and then renamed.

    Segments form an append-only log when read together, or table versions when read via `latest`.
    Publishing requires a single writer and, like streaming checkpoints, an atomic rename.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._published_here: list[str] = []

    def latest_name(self) -> str:
        """Return the latest segment name, or an empty string. Names sort in publish order."""
        dir_name = storage.find_last_glob_match(self.spark, self._path("*")) or ""
        return dir_name.removeprefix(_PREFIX)

    def latest(self) -> str | None:
        """Return the path of the latest segment, or None if nothing has been published."""
        name = self.latest_name()
        return self._path(name) if name else None

    def paths(self) -> list[str]:
        """Return the paths of all published segments, oldest first."""
        dir_names = storage.list_child_names(self.spark, self.root, _PREFIX)
        return [f"{self.root}/{dir_name}" for dir_name in dir_names]

    def superseded(self) -> list[str]:
        """Return the paths of superseded table versions. Log batches are never included."""
        return [path for path in self.paths()[:-1] if path.endswith(f"_{_VERSION}")]

    def holds(self, label: str) -> bool:
        """Return whether a segment exists with `label`, e.g. from an earlier batch attempt."""
        return (
            storage.find_last_glob_match(
                self.spark, self._path(f"{'?' * _DIGITS}_{label}")
            )
            is not None
        )

    @contextmanager
    def publish(self, label: str = _VERSION) -> Iterator[str]:
        """Yield a hidden staging path and publish it if the block writes to it and succeeds."""
        staging_path = f"{self.root}/_draft-{uuid4().hex}"
        with configured(self.spark, PARQUET_SETTINGS):
            yield staging_path
        if storage.exists(self.spark, staging_path):
            sequence_number = int(self.latest_name()[:_DIGITS] or 0) + 1
            segment_path = self._path(f"{sequence_number:0{_DIGITS}d}_{label}")
            storage.rename(self.spark, staging_path, segment_path)
            self._published_here.append(segment_path)
            log.info("published %s", segment_path)

    def retire_own(self, keep: int) -> None:
        """Delete the segments published by this instance, except for the latest `keep`."""
        while len(self._published_here) > keep:
            storage.remove(self.spark, self._published_here.pop(0))

    def latest_note(self, filename: str) -> str | None:
        """Read a metadata file from the latest segment, or return None if it is missing."""
        latest_path = self.latest()
        return (
            storage.read_text_file(self.spark, f"{latest_path}/{filename}")
            if latest_path
            else None
        )

    def read_latest(self, schema: StructType, subdir: str = "") -> DataFrame:
        """Read the latest segment or its `subdir`. The result is empty if there is no segment."""
        latest_path = self.latest()
        return self._read(latest_path and f"{latest_path}/{subdir}", schema)

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all published segments."""
        return self._read(self.root if self.latest_name() else None, schema)

    def _path(self, name: str) -> str:
        return f"{self.root}/{_PREFIX}{name}"

    def _read(self, path: str | None, schema: StructType) -> DataFrame:
        if path is None:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize out of the plan."""
    return spark.createDataFrame([], schema).limit(0)


def save_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Publish `df` as a new version of the table at `root` and read it back."""
    versions = SegmentStore(df.sparkSession, root)
    with versions.publish() as staging_path:
        df.write.parquet(staging_path)
    return versions.read_latest(df.schema)
