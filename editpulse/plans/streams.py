"""Additional streaming jobs over the captured edits: late data, live tables and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.edits import is_article_change
from editpulse.operators import domain_trends, minutes
from editpulse.plans.defaults import REPLAY_BATCH_SPAN
from editpulse.sources.capture import count_rows, read_table, stream_table
from editpulse.sources.segments import save_snapshot
from editpulse.sources.tables import SummaryTables
from editpulse.sources.workspace import Workspace, resolve_output_dir
from editpulse.streaming import signals
from editpulse.streaming.guards import LateEditRouter, run_clock_guard
from editpulse.streaming.live_tables import HourlyCounts, PageLeaderboard
from editpulse.streaming.processor import start_appending, start_distinct_page_counts
from editpulse.streaming.replay import replay_by_arrival
from editpulse.streaming.runtime import StreamRun, drain_to_log, backlog_read_settings


def _read_archived_edits(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the edits to replay, selecting only the columns that the stream needs."""
    return read_table(spark, data_dir, "article_edits").select(
        *columns, "event_time", "arrived_at"
    )


def stream_late_drop(
    spark: SparkSession, data_dir: str, batch_span: timedelta = REPLAY_BATCH_SPAN
) -> DataFrame:
    """Build the domain table over multiple micro-batches, letting the watermark drop late edits."""
    workspace = Workspace(spark, "late-drop")
    table = SummaryTables.under(spark, workspace.root).domain
    replay_by_arrival(
        _read_archived_edits(spark, data_dir, "server_name", "bot"),
        batch_span,
        workspace,
        lambda edits, run: start_appending(minutes.domain_minutes(edits), table, run),
    )
    return table.read().drop("window_hour")


def stream_late_quarantine(
    spark: SparkSession, data_dir: str, batch_span: timedelta = REPLAY_BATCH_SPAN
) -> DataFrame:
    """Quarantine and return edits that arrived after their window closed, for a later merge."""
    workspace = Workspace(spark, "late-quarantine")
    router = LateEditRouter(spark, workspace.path("routed_edits"))
    edits = read_table(spark, data_dir, "article_edits")
    replay_by_arrival(edits, batch_span, workspace, router.start)
    return router.late().select(
        "edit_id",
        "server_name",
        "title",
        "bot",
        "event_time",
        "arrived_at",
        "watermark_at",
    )


def stream_clock_guard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream edits into the domain table, quarantining those with implausible timestamps."""
    root = resolve_output_dir(spark, output_dir, "clock-guard")
    table = SummaryTables.under(spark, root).domain
    edits = stream_table(spark, data_dir, "change_events").filter(is_article_change())
    run_clock_guard(edits, table, f"{root}/quarantine", StreamRun(f"{root}/checkpoint"))
    return table.read().drop("window_hour")


def stream_dedup_hot_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream deduplicated edits into the page table so that redeliveries cannot make a page hot."""
    root = resolve_output_dir(spark, output_dir, "distinct-page-counts")
    table = SummaryTables.under(spark, root).page
    run = StreamRun(
        f"{root}/checkpoint", backlog=count_rows(spark, data_dir, "article_edits")
    )
    edits = stream_table(spark, data_dir, "article_edits")
    with backlog_read_settings(spark, run.backlog):
        run.wait(start_distinct_page_counts(edits, table, run))
    return table.read().drop("window_hour")


def stream_rolling_editor_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count bot and human edits over a 60-minute window that slides every minute."""
    totals = signals.rolling_editor_totals(
        stream_table(spark, data_dir, "article_edits")
    )
    return drain_to_log(totals, resolve_output_dir(spark, output_dir, "rolling-totals"))


def stream_hourly_upsert(
    spark: SparkSession, data_dir: str, batch_span: timedelta = REPLAY_BATCH_SPAN
) -> DataFrame:
    """Upsert hourly edit counts per domain after each micro-batch, so late edits are included."""
    workspace = Workspace(spark, "hourly-counts")
    counts = HourlyCounts(spark, workspace.path("domain_hours"))
    edits = _read_archived_edits(spark, data_dir, "server_name", "bot")
    replay_by_arrival(edits, batch_span, workspace, counts.start)
    return counts.read()


def stream_page_leaderboard(
    spark: SparkSession, data_dir: str, batch_span: timedelta = REPLAY_BATCH_SPAN
) -> DataFrame:
    """Maintain a streaming leaderboard of the last hour's top ten pages per domain."""
    workspace = Workspace(spark, "leaderboard")
    leaderboard = PageLeaderboard(spark, workspace.root)
    edits = _read_archived_edits(spark, data_dir, "server_name", "title")
    replay_by_arrival(edits, batch_span, workspace, leaderboard.start)
    return leaderboard.read()


def stream_page_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of five or more edits to a page, including across minute boundaries."""
    bursts = signals.page_bursts(stream_table(spark, data_dir, "article_edits"))
    backlog = count_rows(spark, data_dir, "article_edits")
    return drain_to_log(
        bursts, resolve_output_dir(spark, output_dir, "bursts"), backlog
    )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a domain's edits per minute exceed its historical 99th percentile."""
    root = resolve_output_dir(spark, output_dir, "surges")
    thresholds = domain_trends.surge_thresholds(
        read_table(spark, data_dir, "domain_history")
    )
    edits = stream_table(spark, data_dir, "article_edits")
    alerts = signals.surge_alerts(
        edits, save_snapshot(thresholds, f"{root}/thresholds")
    )
    return drain_to_log(alerts, root)


def stream_new_page_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join new articles to the edits in their first hour, to measure early activity."""
    page_edits = signals.new_page_edits(stream_table(spark, data_dir, "change_events"))
    return drain_to_log(page_edits, resolve_output_dir(spark, output_dir, "new-pages"))


def stream_domain_silence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an inactivity alert whenever a domain has no edits for more than 30 minutes."""
    alerts = signals.domain_silences(stream_table(spark, data_dir, "article_edits"))
    return drain_to_log(alerts, resolve_output_dir(spark, output_dir, "silences"))
