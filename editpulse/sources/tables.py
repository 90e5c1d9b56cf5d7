"""Time-partitioned Parquet tables, including the domain and page summary tables."""

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros
from pyspark.sql.types import StructType

from editpulse import schemas
from editpulse.functions.times import HOUR, floor_to
from editpulse.session import CACHE_SETTINGS, cached, configured
from editpulse.sources import storage
from editpulse.sources.segments import PARQUET_SETTINGS, SegmentStore, empty_table

DOMAIN_TABLE = "domain_minutes"
PAGE_TABLE = "page_minutes"

# Hidden column identifying the source backlog of a row that no stream has contributed to.
INSERTED_BY = "inserted_by"

_PERIODS_FILE = "periods"

_WRITE_SETTINGS = {
    **PARQUET_SETTINGS,
    # AQE splits a skewed hourly partition across tasks, but streaming queries disable it.
    "spark.sql.adaptive.enabled": "true",
    # Each hour is written to its own file anyway, so coalescing small partitions saves nothing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Listing a few days of hourly partitions is faster on the driver than in a Spark job.
_READ_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}


def table_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the table settings for a whole block so its threads cannot reset them for each other."""
    return configured(spark, {**_WRITE_SETTINGS, **_READ_SETTINGS, **CACHE_SETTINGS})


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, time partitioning and sort order within files."""

    schema: StructType
    cluster_by: tuple[str, ...]
    time_column: str = "window_start"
    partition_column: str = "window_hour"
    period: timedelta = HOUR

    def period_start(self) -> Column:
        """Return the start timestamp of each row's partition."""
        return floor_to(self.time_column, self.period)

    def is_in(self, partition_starts: set[int]) -> Column:
        """Return a predicate matching rows in the given partitions (epoch microseconds)."""
        return unix_micros(self.period_start()).isin(partition_starts).eqNullSafe(True)


DOMAIN_MINUTES_LAYOUT = TableLayout(schemas.DOMAIN_MINUTE, cluster_by=("server_name",))
PAGE_MINUTES_LAYOUT = TableLayout(
    schemas.PAGE_MINUTE, cluster_by=("server_name", "page_title")
)


class TimePartitionedTable:
    """A table with one partition directory of sorted files per UTC period.

    A full overwrite publishes a new version alongside the old one, so a failed run leaves the
    old version readable. All other writes go to the current version.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout) -> None:
        self.spark = spark
        self.root = root
        self.layout = layout
        self.versions = SegmentStore(spark, root)
        self._rebuilds = SegmentStore(spark, f"{root}/_rebuilds")

    def read(self) -> DataFrame:
        """Read all rows with the partition column. Filter on that column to prune partitions."""
        layout = self.layout
        version_path = self.versions.latest()
        schema = layout.schema
        if layout.partition_column not in schema.names:
            schema = schemas.record(
                schema, **{layout.partition_column: schemas.TIMESTAMP}
            )
        if version_path is None:
            return empty_table(self.spark, schema)
        with configured(self.spark, _READ_SETTINGS):
            df = (
                self.spark.read.schema(schema)
                .option("timeZone", "UTC")
                .parquet(version_path)
            )
        is_placeholder = isnull(layout.time_column) & isnotnull(layout.partition_column)
        return df.filter(~is_placeholder).select(*schema.names)

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the partition starts in `df` as epoch microseconds, ignoring null timestamps."""
        starts_df = df.select(unix_micros(self.layout.period_start())).distinct()
        return {start for (start,) in starts_df.collect() if start is not None}

    def read_periods(self, partition_starts: set[int]) -> DataFrame:
        """Read the given partitions without scanning any others."""
        start = unix_micros(self.layout.partition_column)
        return (
            self.read()
            .filter(start.isin(partition_starts))
            .select(*self.layout.schema.names)
        )

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the rows that a stream may have written to the partitions covered by `df`."""
        schema = schemas.record(self.layout.schema, **{INSERTED_BY: schemas.STRING})
        table_with_lineage = TimePartitionedTable(
            self.spark, self.root, replace(self.layout, schema=schema)
        )
        existing_df = table_with_lineage.read_periods(self.periods_of(df))
        return existing_df.filter(isnull(INSERTED_BY)).drop(INSERTED_BY)

    def outside_rebuilt(self, df: DataFrame) -> DataFrame:
        """Filter out rows in rebuilt partitions, which the rebuild has already counted."""
        rebuilt_starts = self._rebuilt_periods()
        return df.filter(~self.layout.is_in(rebuilt_starts)) if rebuilt_starts else df

    def replace(self, df: DataFrame) -> None:
        """Create or fully overwrite the table with `df`."""
        with self.versions.publish() as staging_path:
            self._write(self._with_partition(df), staging_path, "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(self._with_partition(df), self._current_version(), "append")

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions covered by `df` (dynamic partition overwrite)."""
        self._write(self._with_partition(df), self._current_version(), "overwrite")

    def rebuild(self, partition_starts: set[int], df: DataFrame) -> None:
        """Overwrite the given partitions with `df` and exclude them from future streaming writes.

        Dynamic overwrite only replaces partitions that receive rows, so a partition that becomes
        empty gets a placeholder row of nulls, which `read` filters out.
        """
        if not partition_starts <= (rebuilt_starts := self._rebuilt_periods()):
            with self._rebuilds.publish() as staging_path:
                metadata = " ".join(map(str, sorted(rebuilt_starts | partition_starts)))
                storage.write_text_atomically(
                    self.spark, f"{staging_path}/{_PERIODS_FILE}", metadata
                )
        partition_column = self.layout.partition_column
        df = self._with_partition(df.filter(self.layout.is_in(partition_starts)))
        if self.versions.latest() is None:
            # A new table has no stale partitions, so `df` is used once and needs no caching.
            self._write(df, self._current_version(), "overwrite")
            return
        with cached(df, StorageLevel.DISK_ONLY):
            stale_df = self.read_periods(partition_starts - self.periods_of(df))
            placeholders_df = (
                self._with_partition(stale_df).select(partition_column).distinct()
            )
            output_df = df.unionByName(placeholders_df, allowMissingColumns=True)
            self._write(output_df, self._current_version(), "overwrite")

    def partition_folders(self) -> dict[str, str]:
        """Map each stored partition's UTC timestamp string to its directory path."""
        version_path = self.versions.latest()
        prefix = f"{self.layout.partition_column}="
        names = (
            storage.list_child_names(self.spark, version_path, prefix)
            if version_path
            else []
        )
        return {
            unquote(name.removeprefix(prefix)): f"{version_path}/{name}"
            for name in names
        }

    def _current_version(self) -> str:
        if version_path := self.versions.latest():
            return version_path
        with self.versions.publish() as staging_path:
            storage.make_dirs(self.spark, staging_path)
        return self.versions.latest()

    def _rebuilt_periods(self) -> set[int]:
        return set(map(int, (self._rebuilds.latest_note(_PERIODS_FILE) or "").split()))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        layout = self.layout
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in layout.schema)
        )
        return typed_df.withColumn(layout.partition_column, layout.period_start())

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        layout = self.layout
        partition_column = self.layout.partition_column
        with configured(df.sparkSession, _WRITE_SETTINGS):
            (
                df.hint("rebalance", partition_column)
                .sortWithinPartitions(
                    partition_column, *layout.cluster_by, layout.time_column
                )
                .write.options(timeZone="UTC", partitionOverwriteMode="dynamic")
                .parquet(path, mode=mode, partitionBy=partition_column)
            )


class SummaryTables(NamedTuple):
    """Per-minute edit count tables for domains and hot pages."""

    domain: TimePartitionedTable
    page: TimePartitionedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "SummaryTables":
        """Return both tables at their default paths under `root`."""
        return cls(
            TimePartitionedTable(
                spark, f"{root}/{DOMAIN_TABLE}", DOMAIN_MINUTES_LAYOUT
            ),
            TimePartitionedTable(spark, f"{root}/{PAGE_TABLE}", PAGE_MINUTES_LAYOUT),
        )
