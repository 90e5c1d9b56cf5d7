"""Summary tables accessed through a Spark connector, e.g. in a cloud warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from editpulse.sources.tables import DOMAIN_TABLE, PAGE_TABLE, SummaryTables


@dataclass(frozen=True)
class WarehouseTable:
    """An existing table accessed by `name` through a Spark `connector` configured with `options`.

    The processor and the dashboard use it in place of a `TimePartitionedTable`. The warehouse
    handles partitioning, clustering and expiry; see `definitions` for the DDL.
    """

    spark: SparkSession
    connector: str
    name: str
    options: Mapping[str, str]

    @classmethod
    def pair(
        cls,
        spark: SparkSession,
        connector: str,
        prefix: str,
        options: Mapping[str, str],
    ) -> tuple["WarehouseTable", ...]:
        """Return the domain and page tables, with `prefix` prepended to their default names."""
        names = (DOMAIN_TABLE, PAGE_TABLE)
        return tuple(
            cls(spark, connector, f"{prefix}{name}", options) for name in names
        )

    def read(self) -> DataFrame:
        """Read all rows. Filters and projections are pushed down to the connector."""
        return (
            self.spark.read.format(self.connector)
            .options(**self.options)
            .load(self.name)
        )

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the `window_start` range of `df`, inclusive."""
        start = unix_micros("window_start")
        min_start, max_start = df.agg(F.min(start), F.max(start)).first()
        bounds = (
            timestamp_micros(lit(bound).cast("long"))
            for bound in (min_start, max_start)
        )
        return self.read().filter(col("window_start").between(*bounds))

    def outside_rebuilt(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, since this library never rebuilds warehouse partitions."""
        return df

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        df.write.format(self.connector).options(**self.options).mode("append").save(
            self.name
        )


def open_tables(
    spark: SparkSession, uri: str
) -> SummaryTables | tuple[WarehouseTable, ...]:
    """Open both tables at `warehouse://connector/prefix?option=value` or in a directory."""
    parts = urlsplit(uri)
    if parts.scheme == "warehouse":
        options = dict(parse_qsl(parts.query))
        return WarehouseTable.pair(
            spark, parts.netloc, parts.path.removeprefix("/"), options
        )
    return SummaryTables.under(spark, uri)
