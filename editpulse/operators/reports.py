"""Dashboard reports over the two summary tables, and helpers that reshape them for charts.

Every report looks back from an `as_of` timestamp. Null sums rank last and are shown as 0.
Page totals include only stored hot minutes, so they are lower bounds on a page's edits.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, try_divide

from editpulse.functions.edits import BOTS, HUMANS, clean_title
from editpulse.functions.times import DAY, HOUR, floor_to, add_duration
from editpulse.operators.ranking import (
    build_ranking_order,
    with_global_row_number,
    top_n,
    top_n_per_group,
)

# Row limits for the dashboard's three rankings.
TOP_DOMAINS = 5
PODIUM_SIZE = 3
PAGES_PER_DOMAIN = 10

EDITOR_TOTAL_COLUMNS = ["total_bot_edits", "total_human_edits"]
PAGE_TOTAL_COLUMN = "total_edits_hour"


def filter_recent_minutes(
    minutes: DataFrame, as_of: datetime | Column, lookback: timedelta
) -> DataFrame:
    """Keep minutes that start at or after `as_of - lookback`. There is no upper bound.

    If the table is partitioned by hour, earlier partitions are pruned.
    """
    cutoff = add_duration(lit(as_of), -lookback)
    if "window_hour" in minutes.columns:
        minutes = minutes.filter(col("window_hour") >= floor_to(cutoff, HOUR))
    return minutes.filter(col("window_start") >= cutoff)


def _sum_bot_and_human_edits(domain_minutes: DataFrame, *keys: str) -> DataFrame:
    return domain_minutes.groupBy(*keys).agg(
        F.sum("bot_edits").alias("total_bot_edits"),
        F.sum("human_edits").alias("total_human_edits"),
    )


def editor_totals(
    domain_minutes: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Sum bot and human edits across all domains. Always returns exactly one row."""
    return _sum_bot_and_human_edits(
        filter_recent_minutes(domain_minutes, as_of, lookback)
    ).fillna(0, EDITOR_TOTAL_COLUMNS)


def top_domains(
    domain_minutes: DataFrame,
    as_of: datetime,
    lookback: timedelta = HOUR,
    limit: int = TOP_DOMAINS,
) -> DataFrame:
    """Return the top domains by bot plus human edits, excluding edits of unknown editor type."""
    totals = _sum_bot_and_human_edits(
        filter_recent_minutes(domain_minutes, as_of, lookback), "server_name"
    )
    order = build_ranking_order(
        col("total_bot_edits") + col("total_human_edits"), "server_name"
    )
    ranked = top_n(totals, order, limit).fillna(0, EDITOR_TOTAL_COLUMNS)
    return ranked.select("place", "server_name", *EDITOR_TOTAL_COLUMNS)


def edit_trend(
    domain_minutes: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Sum bot and human edits per stored minute across all domains. Empty minutes have no row."""
    totals = _sum_bot_and_human_edits(
        filter_recent_minutes(domain_minutes, as_of, lookback), "window_start"
    )
    return totals.fillna(0, EDITOR_TOTAL_COLUMNS)


def page_totals(
    page_minutes: DataFrame, as_of: datetime | Column, lookback: timedelta = HOUR
) -> DataFrame:
    """Sum each page's edits over its recent hot minutes, as input for both page rankings."""
    pages = filter_recent_minutes(page_minutes, as_of, lookback).groupBy(
        "server_name", "page_title"
    )
    return pages.agg(F.sum("edit_count").alias(PAGE_TOTAL_COLUMN))


def top_pages(totals: DataFrame, limit: int = PODIUM_SIZE) -> DataFrame:
    """Return the most edited pages across all domains."""
    order = build_ranking_order(PAGE_TOTAL_COLUMN, "server_name", "page_title")
    ranked = top_n(totals, order, limit).fillna(0, [PAGE_TOTAL_COLUMN])
    return ranked.select("place", "server_name", "page_title", PAGE_TOTAL_COLUMN)


def top_pages_per_domain(totals: DataFrame, limit: int = PAGES_PER_DOMAIN) -> DataFrame:
    """Return the most edited pages for each domain."""
    order = build_ranking_order(PAGE_TOTAL_COLUMN, "page_title")
    ranked = top_n_per_group(totals, ["server_name"], order, limit).fillna(
        0, [PAGE_TOTAL_COLUMN]
    )
    return ranked.select("server_name", "place", "page_title", PAGE_TOTAL_COLUMN)


def unpivot_editor_totals(report: DataFrame) -> DataFrame:
    """Unpivot each row's bot and human totals into two rows of `editor` and `edits`."""
    id_columns = [
        column for column in report.columns if column not in EDITOR_TOTAL_COLUMNS
    ]
    labelled = report.withColumnsRenamed(
        {"total_bot_edits": BOTS, "total_human_edits": HUMANS}
    )
    return labelled.unpivot(id_columns, [BOTS, HUMANS], "editor", "edits")


def editor_share(totals: DataFrame) -> DataFrame:
    """Return each editor type's share of `editor_totals`, or no rows if there are no edits."""
    bots, humans = map(col, EDITOR_TOTAL_COLUMNS)
    active = totals.filter((bots > 0) | (humans > 0)).withColumn("both", bots + humans)
    return unpivot_editor_totals(active).select(
        "editor", "edits", try_divide("edits", "both").alias("share")
    )


def top_pages_for_display(totals: DataFrame, limit: int = PODIUM_SIZE) -> DataFrame:
    """Return `top_pages` with display titles, cleaned after ranking so that no pages merge."""
    display_title = clean_title("page_title").alias("clean_title")
    ranked = top_pages(totals, limit)
    return ranked.select(
        "place", "server_name", "page_title", display_title, PAGE_TOTAL_COLUMN
    )


def domain_leaderboard(
    totals: DataFrame, domain: str, limit: int = PAGES_PER_DOMAIN
) -> DataFrame:
    """Return a domain's most edited pages in reverse rank order, for a horizontal bar chart."""
    ranked = top_pages_for_display(totals.filter(col("server_name") == domain), limit)
    return ranked.select("place", "clean_title", PAGE_TOTAL_COLUMN).orderBy(
        desc("place")
    )


def active_domains(
    page_minutes: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return domains with a recent hot page, numbered and sorted by name."""
    return distinct_domains(
        filter_recent_minutes(page_minutes, as_of, lookback)
    ).orderBy("place")


def distinct_domains(pages: DataFrame) -> DataFrame:
    """Return the distinct domains in `pages`, numbered in name order."""
    numbered = with_global_row_number(
        pages.select("server_name").distinct(), [asc_nulls_last("server_name")]
    )
    return numbered.select("place", "server_name")
