"""Bounded-memory approximations of aggregates that would otherwise need all the raw values."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import sketches
from editpulse.sources.capture import read_table
from editpulse.sources.tables import TableLayout, TimePartitionedTable
from editpulse.sources.workspace import resolve_output_dir


def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct editors per domain and hour."""
    return sketches.estimate_distinct_editors(
        read_table(spark, data_dir, "article_edits")
    )


def approx_page_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store hourly page sketches and use them to estimate hourly and 24-hour distinct pages.

    Includes sketches written to `output_dir` by earlier runs, even if their source edits are gone.
    """
    hourly_sketches = sketches.build_hourly_page_sketches(
        read_table(spark, data_dir, "article_edits")
    )
    layout = TableLayout(
        hourly_sketches.schema, cluster_by=(), time_column="window_hour"
    )
    table = TimePartitionedTable(
        spark, resolve_output_dir(spark, output_dir, "page-sketches"), layout
    )
    table.replace_periods(hourly_sketches)
    return sketches.estimate_page_reach(table.read())


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages that account for at least 0.1% of all edits."""
    return sketches.find_heavy_hitter_pages(
        read_table(spark, data_dir, "article_edits")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay quantiles per domain, for tuning the watermark."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "article_edits")
    )
