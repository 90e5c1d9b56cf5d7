"""Domain and page trend queries over the stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from editpulse.functions.times import DAY, floor_to
from editpulse.operators import domain_trends, page_trends
from editpulse.plans.defaults import HISTORY_AS_OF
from editpulse.sources.capture import read_table
from editpulse.sources.tables import TableLayout, TimePartitionedTable
from editpulse.sources.workspace import resolve_output_dir


def domain_rollup(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write hourly and daily rollups, partitioned by day, to retain after minute data expires.

    Overwrites the partition of each day that is rolled up. Pass `first_day` to preserve the totals
    of earlier days whose minute data has partially expired.
    """
    minutes = read_table(spark, data_dir, "domain_history")
    if first_day:
        minutes = minutes.filter(col("window_start") >= floor_to(lit(first_day), DAY))
    rollups = domain_trends.rollup(minutes)
    layout = TableLayout(
        rollups.schema,
        cluster_by=("grain", "server_name"),
        time_column="period_start",
        partition_column="period_day",
        period=DAY,
    )
    table = TimePartitionedTable(
        spark, resolve_output_dir(spark, output_dir, "rollup"), layout
    )
    table.replace_periods(rollups)
    return table.read().drop("period_day")


def smoothed_edit_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the last day's trend with zero-filled gaps and 15-minute moving averages."""
    return domain_trends.smoothed_trend(
        read_table(spark, data_dir, "domain_history"), as_of
    )


def domain_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five domains per hour, with their rank in the previous hour."""
    return domain_trends.rank_history(read_table(spark, data_dir, "domain_history"))


def domain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute edit spikes relative to each domain's previous hour.

    A spike may indicate breaking news or a runaway bot.
    """
    return domain_trends.spikes(read_table(spark, data_dir, "domain_history"))


def bot_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's share of bot edits by hour of day."""
    return domain_trends.bot_share_by_hour(
        read_table(spark, data_dir, "domain_history")
    )


def podium_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dashboard's top three pages as of each minute in the history."""
    return page_trends.podium_history(read_table(spark, data_dir, "page_history"))


def rising_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the last hour's top ten pages per domain by hour-over-hour growth."""
    return page_trends.rising_pages(read_table(spark, data_dir, "page_history"), as_of)


def decayed_page_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Score page activity using exponential decay with a one-hour half-life and no hard cutoff."""
    return page_trends.decayed_scores(
        read_table(spark, data_dir, "page_history"), as_of
    )


def hot_page_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive hot minutes per page, with their size and peak."""
    return page_trends.streaks(read_table(spark, data_dir, "page_history"))


def cross_domain_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles edited in several language editions in the same hour, and which was first."""
    return page_trends.cross_domain_topics(read_table(spark, data_dir, "page_history"))
