"""Dashboard snapshots: five reports for one point in time, replaced atomically on each refresh."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from editpulse.functions.edits import BOTS, clean_title
from editpulse.operators import reports
from editpulse.operators.reports import EDITOR_TOTAL_COLUMNS, PAGE_TOTAL_COLUMN
from editpulse.schemas import TIMESTAMP, INT, LONG, STRING, record
from editpulse.sources.segments import SegmentStore

REPORT_COLUMNS = {
    "totals": EDITOR_TOTAL_COLUMNS,
    "top_domains": ["place", "server_name", *EDITOR_TOTAL_COLUMNS],
    "trend": ["window_start", *EDITOR_TOTAL_COLUMNS],
    "top_pages": ["place", "server_name", "page_title", PAGE_TOTAL_COLUMN],
    "domain_pages": ["server_name", "place", "page_title", PAGE_TOTAL_COLUMN],
}

PANELS = ("share", "podium", "picker", "leaderboard")

_REPORT_SCHEMA = record(
    report=STRING,
    place=INT,
    window_start=TIMESTAMP,
    server_name=STRING,
    page_title=STRING,
    total_bot_edits=LONG,
    total_human_edits=LONG,
    total_edits_hour=LONG,
)


class Dashboard:
    """Serves materialised reports, so the summary tables are scanned only once per refresh."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.versions = SegmentStore(spark, root)

    def refresh(
        self,
        domain_minutes: DataFrame,
        page_minutes: DataFrame,
        as_of: datetime | None = None,
    ) -> None:
        """Publish a new snapshot of the reports for `as_of`, which defaults to the current time.

        A single job writes all five, partitioned by report, so the two page rankings share a
        shuffle and readers always see a consistent snapshot.
        """
        as_of = as_of or datetime.now(UTC)
        page_totals = reports.page_totals(page_minutes, as_of)
        results = {
            "totals": reports.editor_totals(domain_minutes, as_of),
            "top_domains": reports.top_domains(domain_minutes, as_of),
            "trend": reports.edit_trend(domain_minutes, as_of),
            "top_pages": reports.top_pages(page_totals),
            "domain_pages": reports.top_pages_per_domain(page_totals),
        }
        with self.versions.publish() as output_path:
            _union_with_label(results, "report").write.parquet(
                output_path, partitionBy="report"
            )

    def read(self) -> DataFrame:
        """Read all reports in the latest snapshot, with nulls for columns that a report lacks."""
        return self.versions.read_latest(_REPORT_SCHEMA)

    def report(self, name: str) -> DataFrame:
        """Return one report from the latest snapshot, with its own columns, in display order."""
        return _select_report(self.read(), name).orderBy(*REPORT_COLUMNS[name])

    def panel(self, name: str, domain: str | None = None) -> DataFrame:
        """Return one of `PANELS` in display order. `domain` optionally filters the leaderboard."""
        sort_columns = (
            [asc_nulls_last("server_name"), "place"]
            if name == "leaderboard"
            else ["place"]
        )
        return _build_panel(self.read(), name, domain).orderBy(*sort_columns)

    def panels(self, domain: str | None = None) -> DataFrame:
        """Union all panels from one snapshot, with nulls for columns that a panel lacks."""
        snapshot = self.read()
        all_panels = _union_with_label(
            {name: _build_panel(snapshot, name, domain) for name in PANELS}, "panel"
        )
        return all_panels.select(
            "panel", "server_name", "place", "label", "edits", "share"
        )


def _union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    labelled_dfs = (
        df.withColumn(label_column, lit(name)) for name, df in dfs_by_name.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def _select_report(snapshot: DataFrame, name: str) -> DataFrame:
    return snapshot.filter(col("report") == name).select(*REPORT_COLUMNS[name])


def _build_panel(snapshot: DataFrame, name: str, domain: str | None) -> DataFrame:
    if name == "share":
        display_order = when(col("editor") == BOTS, 1).otherwise(2).alias("place")
        shares = reports.editor_share(_select_report(snapshot, "totals"))
        return shares.select(
            display_order, col("editor").alias("label"), "edits", "share"
        )
    if name == "picker":
        return reports.distinct_domains(_select_report(snapshot, "domain_pages"))
    pages = _select_report(
        snapshot, {"podium": "top_pages", "leaderboard": "domain_pages"}[name]
    )
    if name == "leaderboard" and domain is not None:
        pages = pages.filter(col("server_name") == domain)
    label = clean_title("page_title").alias("label")
    return pages.select(
        "server_name", "place", label, col(PAGE_TOTAL_COLUMN).alias("edits")
    )
