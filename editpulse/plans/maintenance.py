"""Jobs that build and maintain the summary tables. The captured data is never modified."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from editpulse.functions.times import HOUR, add_duration
from editpulse.operators import maintenance
from editpulse.operators.minutes import union_summaries
from editpulse.plans.defaults import HISTORY_AS_OF
from editpulse.sources.capture import read_table
from editpulse.sources.definitions import build_summary_definitions
from editpulse.sources.tables import DOMAIN_TABLE, PAGE_TABLE, SummaryTables
from editpulse.sources.workspace import Workspace, resolve_output_dir


def _load_history(spark: SparkSession, data_dir: str, root: str) -> SummaryTables:
    tables = SummaryTables.under(spark, root)
    domain_history = read_table(spark, data_dir, "domain_history")
    maintenance.load(
        tables, domain_history, read_table(spark, data_dir, "page_history")
    )
    return tables


def create_summary_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace both tables from the captured history; return hourly partition stats."""
    root = resolve_output_dir(spark, output_dir, "summary-tables")
    return maintenance.describe_hours(_load_history(spark, data_dir, root))


def define_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "editpulse",
    domain_table: str = DOMAIN_TABLE,
    page_table: str = PAGE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the DDL for both warehouse tables, validated against all stored history.

    Rows that would fail to load are copied to `quarantine/domain` and `quarantine/page` under
    `output_dir`. Each run writes a new version of these quarantine tables.
    """
    quarantine_dir = (
        f"{resolve_output_dir(spark, output_dir, 'definitions')}/quarantine"
    )
    expiry_days = maintenance.RETENTION.days
    domain, page = build_summary_definitions(
        dataset, expiry_days, domain_table, page_table
    )
    # Read without an explicit schema, since the stored schemas are being validated.
    domain.check(
        spark.read.parquet(f"{data_dir}/domain_history.parquet"),
        f"{quarantine_dir}/domain",
    )
    page.check(
        spark.read.parquet(f"{data_dir}/page_history.parquet"), f"{quarantine_dir}/page"
    )
    return domain.describe(spark, "domain").union(page.describe(spark, "page"))


def expire_old_hours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_AS_OF,
    keep: timedelta = maintenance.RETENTION,
) -> DataFrame:
    """Drop expired partitions from a copy of the history; return row counts before and after."""
    workspace = Workspace(spark, "retention")
    tables = _load_history(spark, data_dir, workspace.root)

    def count_partition_rows(count_column: str) -> DataFrame:
        stats = maintenance.describe_hours(tables)
        return stats.select(
            "summary", "window_hour", col("row_count").alias(count_column)
        )

    counts_before = workspace.save(count_partition_rows("rows_before"))
    for table in tables:
        maintenance.expire(table, as_of, workspace.remove, keep)
    is_expired = add_duration("window_hour", HOUR) <= as_of - keep
    return (
        counts_before.unionByName(
            count_partition_rows("rows_after"), allowMissingColumns=True
        )
        .groupBy("summary", "window_hour")
        .agg(
            is_expired.eqNullSafe(True).alias("expired"),
            F.max("rows_before").alias("rows_before"),
            zeroifnull(F.max("rows_after")).alias("rows_after"),
        )
    )


def backfill_summary_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill both tables from archived edits, including late edits that a stream would drop."""
    tables = SummaryTables.under(
        spark, resolve_output_dir(spark, output_dir, "backfill")
    )
    maintenance.backfill(tables, read_table(spark, data_dir, "article_edits"))
    return union_summaries(tables.domain.read(), tables.page.read())


def merge_domain_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge archived edits into the stored domain history, and return each row's merge outcome."""
    table = SummaryTables.under(
        spark, resolve_output_dir(spark, output_dir, "merge")
    ).domain
    table.replace(
        maintenance.aggregate_domain_minutes(
            read_table(spark, data_dir, "domain_history")
        )
    )
    return maintenance.merge_backlog(
        table, read_table(spark, data_dir, "article_edits")
    )


def compact_page_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the page history to one row per page and minute, deduplicating retried appends."""
    table = SummaryTables.under(
        spark, resolve_output_dir(spark, output_dir, "compaction")
    ).page
    return maintenance.compact_pages(table, read_table(spark, data_dir, "page_history"))
