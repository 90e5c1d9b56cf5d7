"""Stream processor jobs over a captured topic or feed. Each query returns the stored results."""

from contextlib import closing
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from editpulse import schemas
from editpulse.operators import maintenance, reports
from editpulse.operators.minutes import union_summaries
from editpulse.plans.defaults import (
    FEED_AS_OF,
    FIRST_START_AT,
    REPAIR_END,
    REPAIR_START,
    RESTART_AT,
)
from editpulse.sources.capture import count_rows, read_table, stream_table
from editpulse.sources.segments import empty_table
from editpulse.sources.tables import SummaryTables
from editpulse.sources.topics import ParquetTopic, StartingPosition, open_topic
from editpulse.sources.warehouse import WarehouseTable, open_tables
from editpulse.sources.workspace import Workspace, resolve_output_dir
from editpulse.streaming import processor
from editpulse.streaming.ingest import run_ingest
from editpulse.streaming.replay import Replay
from editpulse.streaming.runtime import StreamRun, process_all_available, stopping


def _create_tables_and_run(
    spark: SparkSession, root: str, backlog: int = 0
) -> tuple[SummaryTables, StreamRun]:
    return SummaryTables.under(spark, root), StreamRun(
        f"{root}/checkpoint", backlog=backlog
    )


def stream_domain_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the domain table: total, bot and human edits per finalized minute."""
    tables, run = _create_tables_and_run(
        spark, resolve_output_dir(spark, output_dir, "domain-counts")
    )
    messages = stream_table(spark, data_dir, "topic_messages")
    run.wait(processor.start_domain_counts(messages, tables.domain, run))
    return tables.domain.read().drop("window_hour")


def stream_hot_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the page table: pages edited at least twice in a finalized minute."""
    root = resolve_output_dir(spark, output_dir, "page-counts")
    tables, run = _create_tables_and_run(
        spark, root, count_rows(spark, data_dir, "topic_messages")
    )
    messages = stream_table(spark, data_dir, "topic_messages")
    run.wait(processor.start_page_counts(messages, tables.page, run))
    return tables.page.read().drop("window_hour")


def run_stream_processor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into both summary tables concurrently."""
    root = resolve_output_dir(spark, output_dir, "processor")
    tables, run = _create_tables_and_run(
        spark, root, count_rows(spark, data_dir, "topic_messages")
    )
    processor.run_processor(
        stream_table(spark, data_dir, "topic_messages"), *tables, run
    )
    return union_summaries(tables.domain.read(), tables.page.read())


def restart_stream_processor(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Populate both summary tables in two runs, resuming the second from the first's checkpoints.

    The first run processes only the messages that arrived before `restart_at`.
    """
    workspace = Workspace(spark, "restart")
    backlog = count_rows(spark, data_dir, "topic_messages")
    tables, run = _create_tables_and_run(spark, workspace.root, backlog)
    run_number = when(col("arrived_at") < restart_at, 1).otherwise(2)
    replay = Replay(
        read_table(spark, data_dir, "topic_messages"), run_number, workspace
    )
    with closing(replay):
        while replay.deliver_next():
            processor.run_processor(replay.stream(), *tables, run)
    return union_summaries(tables.domain.read(), tables.page.read())


def repair_live_tables(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPAIR_START,
    end: datetime = REPAIR_END,
    stopped_at: datetime = RESTART_AT,
) -> DataFrame:
    """Stop the processor, rebuild a range of hourly partitions from the archive, and resume.

    The rebuilt partitions in [`start`, `end`) include late edits and exclude redelivered
    duplicates. The resumed processor never appends to them, even for windows still in its state.
    """
    workspace = Workspace(spark, "repair")
    backlog = count_rows(spark, data_dir, "article_edits")
    tables, run = _create_tables_and_run(spark, workspace.root, backlog)
    archive = read_table(spark, data_dir, "article_edits")
    replay = Replay(
        archive, when(col("arrived_at") < stopped_at, 1).otherwise(2), workspace
    )
    with closing(replay):
        replay.deliver_next()
        processor.run_processor_on_edits(replay.stream(), *tables, run)
        maintenance.repair(tables, archive, start, end)
        replay.deliver_next()
        processor.run_processor_on_edits(replay.stream(), *tables, run)
    return union_summaries(tables.domain.read(), tables.page.read()).drop("window_end")


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = FIRST_START_AT,
    starting: StartingPosition = "latest",
) -> DataFrame:
    """Count edits per minute and domain with a new stream that skips the topic's backlog."""
    workspace = Workspace(spark, "fresh-start")
    table = SummaryTables.under(spark, workspace.root).domain
    run = StreamRun(workspace.path("checkpoint"), interval=timedelta(0))
    topic = ParquetTopic(spark, workspace.path("topic"), ordered=False)
    captured_messages = read_table(spark, data_dir, "topic_messages")

    topic.publish(captured_messages.filter(col("arrived_at") < started_at), "backlog")
    messages = topic.stream(run.checkpoint, starting)
    with stopping([processor.start_domain_counts(messages, table, run)]) as queries:
        topic.publish(
            captured_messages.filter(col("arrived_at") >= started_at), "arrivals"
        )
        process_all_available(queries)
    return table.read().drop("window_hour")


def live_topic_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    tables: str | None = None,
    checkpoint: str | None = None,
    starting: StartingPosition = "latest",
) -> DataFrame:
    """Stream a topic into two warehouse tables as a long-running job.

    `topic` and `tables` are addresses accepted by `open_topic` and `open_tables`. With `topic`, the
    job runs until one of its queries is stopped. Otherwise it reads the captured topic and exits
    once caught up. Without `tables`, Spark's Parquet connector is used as a stub warehouse.
    """
    if topic and not checkpoint:
        raise ValueError("a live topic needs a lasting checkpoint")
    backlog = 0 if topic else count_rows(spark, data_dir, "topic_messages")
    run = StreamRun(
        resolve_output_dir(spark, checkpoint, "live-checkpoint"), timedelta(0), backlog
    )
    targets = open_tables(spark, tables) if tables else _create_stub_warehouse(spark)
    if topic:
        messages = open_topic(spark, topic).stream(run.checkpoint, starting)
        processor.run_processor(messages, *targets, run)
    else:
        messages = stream_table(spark, data_dir, "topic_messages")
        with stopping(processor.start_processor(messages, *targets, run)) as queries:
            process_all_available(queries)
    return union_summaries(*(table.read() for table in targets))


def _create_stub_warehouse(spark: SparkSession) -> tuple[WarehouseTable, ...]:
    prefix = Workspace(spark, "warehouse").path("")
    tables = WarehouseTable.pair(spark, "parquet", prefix, options={})
    for table, schema in zip(
        tables, (schemas.DOMAIN_MINUTE, schemas.PAGE_MINUTE), strict=True
    ):
        table.append(empty_table(spark, schema))
    return tables


def _ingest_and_stream_feed(
    spark: SparkSession, data_dir: str, root: str, run: StreamRun
) -> DataFrame:
    """Publish the captured feed to a topic under `root`, and stream it from the beginning."""
    topic = ParquetTopic(spark, f"{root}/topic", ordered=False)
    run_ingest(stream_table(spark, data_dir, "feed_lines"), topic, run.branch("ingest"))
    return topic.stream(run.checkpoint, "earliest")


def feed_to_top_domains(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FEED_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: raw feed, topic, domain table, top five domains."""
    root = resolve_output_dir(spark, output_dir, "feed-to-domains")
    tables, run = _create_tables_and_run(spark, root)
    messages = _ingest_and_stream_feed(spark, data_dir, root, run)
    run.wait(processor.start_domain_counts(messages, tables.domain, run))
    return reports.top_domains(tables.domain.read(), as_of)


def feed_to_top_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FEED_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: raw feed, topic, page table, top ten pages per domain."""
    root = resolve_output_dir(spark, output_dir, "feed-to-pages")
    tables, run = _create_tables_and_run(
        spark, root, count_rows(spark, data_dir, "feed_lines")
    )
    messages = _ingest_and_stream_feed(spark, data_dir, root, run)
    run.wait(processor.start_page_counts(messages, tables.page, run))
    totals = reports.page_totals(tables.page.read(), as_of)
    return reports.top_pages_per_domain(totals).drop("place")
