"""Generate warehouse DDL for the summary tables from their layouts."""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, is_valid_utf8, lit, unix_micros
from pyspark.sql.types import StructField

from editpulse.functions.times import EPOCH, HOUR, to_micros
from editpulse.schemas import TIMESTAMP, INT, LONG, STRING, record
from editpulse.sources.segments import save_snapshot
from editpulse.sources.tables import (
    DOMAIN_MINUTES_LAYOUT,
    DOMAIN_TABLE,
    PAGE_MINUTES_LAYOUT,
    PAGE_TABLE,
    TableLayout,
)

log = logging.getLogger(__name__)

# The warehouse's type names, partition granularities and supported timestamp range.
_WAREHOUSE_TYPE_MAP = {TIMESTAMP: "TIMESTAMP", STRING: "STRING", LONG: "INT64"}
_PARTITION_GRANULARITIES = {HOUR: "HOUR"}
_TIME_RANGE = (datetime.min.replace(tzinfo=UTC), datetime.max.replace(tzinfo=UTC))

_COLUMN_METADATA_SCHEMA = record(
    summary=STRING,
    ordinal=INT,
    column_name=STRING,
    warehouse_type=STRING,
    partition_grain=STRING,
    cluster_place=INT,
    expiry_days=INT,
    statement=STRING,
)


@dataclass(frozen=True)
class TableDefinition:
    """A warehouse table definition. The entire table expires `expiry_days` after creation."""

    name: str
    layout: TableLayout
    expiry_days: int

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w-]+(\.[\w-]+)+", self.name):
            raise ValueError(f"{self.name!r} is not a dataset and a table name")

    def statement(self) -> str:
        """Return the CREATE OR REPLACE TABLE statement."""
        layout = self.layout
        columns = (
            f"  {field.name} {_WAREHOUSE_TYPE_MAP[field.dataType]}"
            for field in layout.schema
        )
        expiration_expr = (
            f"TIMESTAMP_ADD(CURRENT_TIMESTAMP(), INTERVAL {self.expiry_days} DAY)"
        )
        lines = [
            f"CREATE OR REPLACE TABLE `{self.name}` (",
            ",\n".join(columns),
            ")",
            f"PARTITION BY TIMESTAMP_TRUNC({layout.time_column}, {_PARTITION_GRANULARITIES[layout.period]})",
            f"CLUSTER BY {', '.join(layout.cluster_by)}",
            f"OPTIONS (expiration_timestamp = {expiration_expr});",
        ]
        return "\n".join(lines)

    def describe(self, spark: SparkSession, summary_name: str) -> DataFrame:
        """Return one row per column with its partitioning and clustering metadata and the DDL."""
        cluster_positions = {
            name: position for position, name in enumerate(self.layout.cluster_by, 1)
        }
        granularities = {
            self.layout.time_column: _PARTITION_GRANULARITIES[self.layout.period]
        }
        rows = [
            (
                summary_name,
                ordinal,
                field.name,
                _WAREHOUSE_TYPE_MAP[field.dataType],
                granularities.get(field.name),
            )
            + (cluster_positions.get(field.name), self.expiry_days, self.statement())
            for ordinal, field in enumerate(self.layout.schema, 1)
        ]
        return spark.createDataFrame(rows, _COLUMN_METADATA_SCHEMA)

    def check(self, df: DataFrame, quarantine_path: str | None = None) -> int:
        """Validate the schema of `df` and return the number of rows that would fail to load.

        Raises ValueError on a schema mismatch. If `quarantine_path` is set, the invalid rows are
        saved there as a new snapshot, even when there are none.
        """
        expected_types = {field.name: field.dataType for field in self.layout.schema}
        if {field.name: field.dataType for field in df.schema} != expected_types:
            raise ValueError(
                f"{self.name} cannot hold rows of {df.schema.simpleString()}"
            )
        invalid_df = df.filter(greatest(*map(_has_invalid_value, self.layout.schema)))
        invalid_count = (
            save_snapshot(invalid_df, quarantine_path)
            if quarantine_path
            else invalid_df
        ).count()
        if invalid_count:
            hint = f"; see {quarantine_path}" if quarantine_path else ""
            log.warning(
                "%d rows have a time or text that %s cannot hold%s",
                invalid_count,
                self.name,
                hint,
            )
        return invalid_count


def _has_invalid_value(field: StructField) -> Column:
    if field.dataType == TIMESTAMP:
        return ~unix_micros(field.name).between(
            *(to_micros(bound - EPOCH) for bound in _TIME_RANGE)
        )
    return ~is_valid_utf8(field.name) if field.dataType == STRING else lit(False)


def build_summary_definitions(
    dataset: str,
    expiry_days: int,
    domain_table: str = DOMAIN_TABLE,
    page_table: str = PAGE_TABLE,
) -> tuple[TableDefinition, TableDefinition]:
    """Return the domain and page table definitions for `dataset`."""
    return (
        TableDefinition(
            f"{dataset}.{domain_table}", DOMAIN_MINUTES_LAYOUT, expiry_days
        ),
        TableDefinition(f"{dataset}.{page_table}", PAGE_MINUTES_LAYOUT, expiry_days),
    )
