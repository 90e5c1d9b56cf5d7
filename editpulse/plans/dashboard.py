"""Dashboard queries for edit activity by editor type, domain and page."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import reports
from editpulse.operators.dashboard import Dashboard
from editpulse.plans.defaults import FEATURED_DOMAIN, HISTORY_AS_OF
from editpulse.sources.capture import read_table
from editpulse.sources.workspace import resolve_output_dir


def editor_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return one row of bot and human edit counts for the last hour, defaulting to zero."""
    return reports.editor_totals(read_table(spark, data_dir, "domain_history"), as_of)


def top_domains(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the top five domains by edits in the last hour, with bot and human counts."""
    return reports.top_domains(read_table(spark, data_dir, "domain_history"), as_of)


def edit_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return edit counts for each stored minute of the last day, ordered by time."""
    trend = reports.edit_trend(read_table(spark, data_dir, "domain_history"), as_of)
    return trend.orderBy("window_start")


def page_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return unranked edit totals for all hot pages in the last hour."""
    return _load_page_totals(spark, data_dir, as_of).fillna(
        0, [reports.PAGE_TOTAL_COLUMN]
    )


def _load_page_totals(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return reports.page_totals(read_table(spark, data_dir, "page_history"), as_of)


def editor_share(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the bot and human shares of edits in the last hour."""
    return reports.editor_share(editor_totals(spark, data_dir, as_of))


def top_domains_by_editor(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the last hour's top five domains, unpivoted by editor type for a bar chart."""
    return reports.unpivot_editor_totals(top_domains(spark, data_dir, as_of))


def edit_trend_by_editor(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the last day's edit counts per stored minute and editor type, ordered by time."""
    trend = reports.edit_trend(read_table(spark, data_dir, "domain_history"), as_of)
    return reports.unpivot_editor_totals(trend).orderBy("window_start", "editor")


def page_podium(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the last hour's top three pages across all domains, with display titles."""
    return reports.top_pages_for_display(_load_page_totals(spark, data_dir, as_of))


def top_pages_per_domain(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the top ten pages per domain by edits in the last hour."""
    return reports.top_pages_per_domain(_load_page_totals(spark, data_dir, as_of)).drop(
        "place"
    )


def active_domains(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the domains with a hot page in the last hour, to populate the domain picker."""
    return reports.active_domains(read_table(spark, data_dir, "page_history"), as_of)


def domain_leaderboard(
    spark: SparkSession,
    data_dir: str,
    domain: str = FEATURED_DOMAIN,
    as_of: datetime = HISTORY_AS_OF,
) -> DataFrame:
    """Return the last hour's top ten pages for `domain`, in ascending order of edit count."""
    return reports.domain_leaderboard(_load_page_totals(spark, data_dir, as_of), domain)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace all five saved reports with a snapshot at `as_of`, and read them back."""
    dashboard = Dashboard(spark, resolve_output_dir(spark, output_dir, "dashboard"))
    domain_minutes = read_table(spark, data_dir, "domain_history")
    dashboard.refresh(
        domain_minutes, read_table(spark, data_dir, "page_history"), as_of
    )
    return dashboard.read().drop("place")


def serve_saved_dashboard(
    spark: SparkSession,
    data_dir: str,
    dashboard_dir: str | None = None,
    domain: str | None = None,
    as_of: datetime = HISTORY_AS_OF,
) -> DataFrame:
    """Serve the editor share, top pages, domain picker and leaderboards from the saved reports.

    The summary tables are read only for an initial refresh, if `dashboard_dir` has no reports yet.
    """
    root = resolve_output_dir(spark, dashboard_dir, "dashboard")
    dashboard = Dashboard(spark, root)
    if not dashboard.versions.latest():
        refresh_dashboard(spark, data_dir, as_of, root)
    return dashboard.panels(domain)
