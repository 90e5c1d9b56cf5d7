"""Summary table maintenance: loading, backfills, merges, repairs and retention."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from editpulse.functions.edits import COUNT_COLUMNS, sum_or_zero, sum_columns
from editpulse.functions.times import DAY, EPOCH, HOUR, to_micros
from editpulse.operators.minutes import domain_minutes, page_minutes
from editpulse.schemas import DOMAIN_MINUTE, LONG, PAGE_MINUTE, STRING, record
from editpulse.session import cached, run_concurrently
from editpulse.sources.tables import (
    DOMAIN_MINUTES_LAYOUT,
    INSERTED_BY,
    PAGE_MINUTES_LAYOUT,
    SummaryTables,
    TimePartitionedTable,
    table_settings,
)

# Retention period for the summary tables.
RETENTION = 3 * DAY

# Summary table layouts with extra metadata columns, which regular readers do not see.
MERGED_DOMAIN_MINUTES = replace(
    DOMAIN_MINUTES_LAYOUT,
    schema=record(DOMAIN_MINUTE, backlogs=ArrayType(STRING), **{INSERTED_BY: STRING}),
)
COMPACTED_PAGE_MINUTES = replace(
    PAGE_MINUTES_LAYOUT, schema=record(PAGE_MINUTE, stored_rows=LONG, retried_rows=LONG)
)


def load(tables: SummaryTables, domain_df: DataFrame, page_df: DataFrame) -> None:
    """Create or replace both tables from pre-aggregated per-minute counts."""
    with table_settings(domain_df.sparkSession):
        run_concurrently(
            domain_df.sparkSession,
            lambda: tables.domain.replace(domain_df),
            lambda: tables.page.replace(page_df),
        )


def backfill(
    tables: SummaryTables, edits: DataFrame, hours: set[int] | None = None
) -> None:
    """Overwrite `hours` in both tables with counts from `edits`, even if an hour ends up empty.

    `hours` defaults to the hours present in `edits`. `edits` must be complete for those hours,
    because the processor will not append to a rebuilt hour. No watermark applies, so late edits
    and the most recent minutes are counted too.
    """
    if hours is None:
        hours = tables.domain.periods_of(
            edits.select(col("event_time").alias("window_start"))
        )
    with table_settings(edits.sparkSession):
        run_concurrently(
            edits.sparkSession,
            lambda: tables.domain.rebuild(hours, domain_minutes(edits)),
            lambda: tables.page.rebuild(hours, page_minutes(edits)),
        )


def repair(
    tables: SummaryTables, archive: DataFrame, start: datetime, end: datetime
) -> None:
    """Rebuild the hours in [`start`, `end`), deduplicating redelivered edits."""
    if (start - EPOCH) % HOUR or (end - EPOCH) % HOUR:
        raise ValueError("a repair must start and end on whole UTC hours")
    hours = set(
        range(to_micros(start - EPOCH), to_micros(end - EPOCH), to_micros(HOUR))
    )
    edits = archive.filter((col("event_time") >= start) & (col("event_time") < end))
    edits = (
        edits.drop("arrived_at")
        .distinct()
        .select("event_time", "server_name", "title", "bot")
    )
    with cached(edits, StorageLevel.DISK_ONLY):
        # Materialize the cache first, or both tables' jobs would race to compute the same partitions.
        edits.count()
        backfill(tables, edits, hours)


def describe_hours(tables: SummaryTables) -> DataFrame:
    """Return row, domain and edit counts for each hourly partition of each table."""

    def describe_table(
        table: TimePartitionedTable, summary_name: str, edits_column: str
    ) -> DataFrame:
        return (
            table.read()
            .groupBy(lit(summary_name).alias("summary"), "window_hour")
            .agg(
                count("*").alias("row_count"),
                count_distinct("server_name").alias("domains"),
                sum_or_zero(edits_column).alias("edits"),
            )
        )

    domain_stats = describe_table(tables.domain, "domain", "total_edits")
    return domain_stats.unionByName(describe_table(tables.page, "page", "edit_count"))


def upsert(
    table: TimePartitionedTable,
    updates: DataFrame,
    merge_rows: Callable[[DataFrame], DataFrame],
    is_applied: Column | None = None,
) -> None:
    """Rewrite partitions affected by `updates`, applying `merge_rows` to existing and new rows.

    A partition is skipped if any of its rows satisfies `is_applied`, which means that it already
    includes these updates.
    """
    with cached(updates):
        periods = table.periods_of(updates)
        if is_applied is not None:
            periods -= table.periods_of(table.read_periods(periods).filter(is_applied))
        if periods:
            pending_updates = updates.filter(table.layout.is_in(periods))
            combined = table.read_periods(periods).unionByName(
                pending_updates, allowMissingColumns=True
            )
            table.replace_periods(merge_rows(combined))


def aggregate_domain_minutes(
    minute_counts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Sum the counts into one row per minute and domain."""
    return minute_counts.groupBy("window_start", "server_name").agg(
        F.max("window_end").alias("window_end"),
        *sum_columns(*COUNT_COLUMNS),
        *extra_aggregates,
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint of `df` that is independent of row order."""
    row_hash = xxhash64(*df.columns).cast("decimal(38, 0)")
    row_count, digest = df.agg(count("*"), F.hex(xxhash64(F.sum(row_hash)))).first()
    return f"{row_count}-{digest}"


def merge_backlog(
    table: TimePartitionedTable, edits: DataFrame, backlog_id: str | None = None
) -> DataFrame:
    """Merge a backlog of edits into the domain table, and return it with each row's `outcome`.

    Rows track the backlogs they include, so the merge is idempotent for a given `backlog_id`.
    The id defaults to a fingerprint of `edits`.
    """
    backlog_id = backlog_id or compute_fingerprint(edits)
    merged_table = TimePartitionedTable(table.spark, table.root, MERGED_DOMAIN_MINUTES)
    is_new = col("is_new").isNotNull()
    includes_backlog = array_contains("backlogs", backlog_id)

    def merge_rows(df: DataFrame) -> DataFrame:
        existing_ids = F.max("backlogs")
        updated_ids = array_append(coalesce(existing_ids, array()), backlog_id)
        is_backlog_only = bool_and(is_new | isnotnull(INSERTED_BY))
        return aggregate_domain_minutes(
            df,
            when(bool_or(is_new), updated_ids)
            .otherwise(existing_ids)
            .alias("backlogs"),
            when(is_backlog_only, coalesce(F.max(INSERTED_BY), lit(backlog_id))).alias(
                INSERTED_BY
            ),
        )

    counts = domain_minutes(edits).withColumn("is_new", lit(True))
    upsert(merged_table, counts, merge_rows, is_applied=includes_backlog)
    outcome = when(col(INSERTED_BY) == backlog_id, "inserted").when(
        includes_backlog, "updated"
    )
    return merged_table.read().select(
        "window_start",
        "server_name",
        *COUNT_COLUMNS,
        outcome.otherwise("kept").alias("outcome"),
    )


def compact_pages(table: TimePartitionedTable, minute_counts: DataFrame) -> DataFrame:
    """Overwrite the page table with one row per page and minute of `minute_counts`, and return it.

    Identical rows come from a retried append and are deduplicated. Rows that differ are partial
    counts and are summed. `minute_counts` may be read from the table itself.
    """
    deduplicated = minute_counts.groupBy(*PAGE_MINUTE.names).agg(
        count("*").alias("copies")
    )
    aggregated = deduplicated.groupBy("window_start", "server_name", "page_title").agg(
        F.max("window_end").alias("window_end"),
        *sum_columns("edit_count"),
        F.sum("copies").alias("stored_rows"),
        F.sum(col("copies") - 1).alias("retried_rows"),
    )
    compacted_table = TimePartitionedTable(
        table.spark, table.root, COMPACTED_PAGE_MINUTES
    )
    compacted_table.replace(aggregated)
    return compacted_table.read().drop("window_hour")


def expire(
    table: TimePartitionedTable,
    as_of: datetime,
    remove: Callable[[str], None],
    retention: timedelta = RETENTION,
) -> None:
    """Call `remove` on the directory of each partition that ended at least `retention` before `as_of`.

    Only directory names are read. Deletion is delegated to the table's owner: `Workspace.remove`
    for a table created in this run, or the storage system's client for a persistent one.
    """
    cutoff = (
        (as_of - retention - table.layout.period)
        .astimezone(UTC)
        .strftime("%Y-%m-%d %H:%M:%S")
    )
    for start, partition_dir in table.partition_folders().items():
        # Partition values sort chronologically, with null last, except for years like "+10000".
        if start <= cutoff and not start.startswith("+"):
            remove(partition_dir)
