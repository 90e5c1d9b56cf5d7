"""Tests for streaming queries across micro-batches, restarts and batch retries."""

from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from editpulse import schemas
from editpulse.operators.maintenance import backfill, merge_backlog
from editpulse.operators.minutes import Windowing, domain_minutes, page_minutes
from editpulse.plans import streams
from editpulse.plans.processor import live_topic_to_warehouse
from editpulse.sources.capture import read_table
from editpulse.sources.segments import empty_table
from editpulse.sources.tables import SummaryTables
from editpulse.sources.topics import ParquetTopic, KafkaTopic
from editpulse.sources.warehouse import WarehouseTable
from editpulse.streaming import processor, runtime, signals
from editpulse.streaming.guards import LateEditRouter, run_clock_guard
from editpulse.streaming.live_tables import HourlyCounts, PageLeaderboard
from editpulse.streaming.runtime import (
    BatchContext,
    StreamRun,
    process_all_available,
    get_state_partitions,
    stopping,
)
from tests.captures import (
    AVO,
    BRELO,
    make_arrow_table,
    at,
    domain_minute_row,
    edit,
    make_df,
    message,
)
from tests.comparing import assert_same_rows, list_parquet_files, collect_sorted_rows


class FileStreamSource:
    """Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark, folder, schema=schemas.EDIT):
        self.folder = folder / "feed"
        self.schema = schema
        self.numbers = count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(self.folder))

    def add(self, *rows):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def tables(spark, tmp_path):
    return SummaryTables.under(spark, str(tmp_path / "tables"))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def live(run):
    return StreamRun(run.checkpoint, interval=timedelta(0))


def read_minute_totals(table):
    """Return (window start offset in seconds, edit count) for each stored domain-minute row."""
    return [
        ((row[0] - at(0)).total_seconds(), row[3])
        for row in collect_sorted_rows(table.read())
    ]


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def change(seconds, kind="edit", change_id=0, arrived=0):
    epoch_seconds = None if seconds is None else int(at(0).timestamp()) + seconds
    return (change_id, AVO, kind, 0, False, "Page", "Ana", epoch_seconds, at(arrived))


def test_windows_emit_once_and_count_late_edits_only_while_open(feed, tables, live):
    steps = [
        ([10, 20, 70], []),
        ([130], [(0, 2)]),
        ([15], [(0, 2)]),
        ([16, 65], [(0, 2)]),
        ([180], [(0, 2), (60, 2)]),
        ([400], [(0, 2), (60, 2), (120, 1), (180, 1)]),
    ]
    query = processor.start_appending(domain_minutes(feed.stream), tables.domain, live)
    with stopping([query]):
        for event_times, expected in steps:
            feed.add(*map(edit, event_times))
            process_all_available([query])
            assert read_minute_totals(tables.domain) == expected
        assert count_state_rows(query) == 1


def test_empty_batch_writes_nothing(feed, tables, run, tmp_path):
    feed.add(edit(0))
    run.wait(processor.start_appending(domain_minutes(feed.stream), tables.domain, run))
    assert not (tmp_path / "tables").exists()


def test_deduplicates_across_batches_and_evicts_expired_state(feed, tables, run):
    first_batch = [edit(0, "Echo", edit_id=1), edit(0, "Real", edit_id=2)]
    second_batch = [
        edit(0, "Echo", edit_id=1, arrived=9),
        edit(0, "Real", edit_id=3),
        edit(500),
    ]
    for rows, expected_state_rows in [(first_batch, 2), (second_batch, 1)]:
        feed.add(*rows)
        query = processor.start_distinct_page_counts(feed.stream, tables.page, run)
        run.wait(query)
        assert count_state_rows(query) == expected_state_rows
    assert collect_sorted_rows(tables.page.read()) == [
        (at(0), at(60), AVO, "Real", 2, at(0))
    ]


def test_distinct_counts_emit_only_when_watermark_reaches_window_end(
    feed, tables, live
):
    null_key_edits = [
        edit(seconds, None, None, edit_id=None) for seconds in (0, 0, 59.999999)
    ]
    same_id_edits = [
        edit(1, "A"),
        edit(1, "B"),
        edit(1, "B", user="Bo"),
        edit(None, "A"),
    ]
    finalized_rows = [
        (at(0), at(60), AVO, "A", 2, at(0)),
        (at(0), at(60), None, None, 2, at(0)),
    ]
    steps = [
        ([], []),
        ([*null_key_edits, *same_id_edits, edit(119.999999)], []),
        ([*null_key_edits, edit(2, "A")], []),
        ([edit(120)], finalized_rows),
        ([*null_key_edits, edit(3, "B"), edit(4, "B")], finalized_rows),
    ]
    query = processor.start_distinct_page_counts(feed.stream, tables.page, live)
    with stopping([query]):
        for rows, expected in steps:
            feed.add(*rows)
            process_all_available([query])
            assert collect_sorted_rows(tables.page.read()) == expected
        assert count_state_rows(query) == 2


@pytest.mark.parametrize("length", [60, 17])
def test_batch_and_streaming_window_counts_match(spark, feed, emitted, length):
    window_config = Windowing(timedelta(seconds=length))
    event_times = (-2e9, -0.000001, 0, 16, 17, 59.999999, 60, None)
    rows = [
        edit(seconds, title)
        for seconds in event_times
        for title in ("A", "A", None, None, "")
    ]
    feed.add(*rows, edit(900))
    streamed_rows, _ = emitted(page_minutes(feed.stream, window_config))
    assert streamed_rows
    assert_same_rows(
        page_minutes(make_df(spark, rows, schemas.EDIT), window_config), streamed_rows
    )


@pytest.mark.parametrize(
    ("master", "cores", "settings", "partitions"),
    [
        ("local[4]", 4, {"spark.sql.shuffle.partitions": "64"}, 4),
        ("yarn", 4000, {"spark.sql.shuffle.partitions": "64"}, 64),
        ("yarn", 4000, {}, 4000),
        ("yarn", 16, {"spark.dynamicAllocation.enabled": "true"}, 200),
        ("spark://master.example:7077", 2, {}, 200),
    ],
)
def test_state_partition_count_depends_on_cores_and_conf(
    master, cores, settings, partitions
):
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default="200": settings.get(key, default)),
        sparkContext=SimpleNamespace(master=master, defaultParallelism=cores),
    )
    assert get_state_partitions(session) == partitions


@pytest.mark.parametrize("pages", [50, 100])
def test_state_partition_count_scales_with_backlog_size(
    spark, tmp_path, monkeypatch, pages
):
    monkeypatch.setattr(runtime, "ROWS_PER_STATE_PARTITION", 15)
    rows = [
        edit(0, str(page), edit_id=edit_id)
        for page in range(pages)
        for edit_id in (1, 2, 2)
    ]
    edits = make_arrow_table([*rows, edit(500)], schemas.EDIT)
    pq.write_table(edits, tmp_path / "article_edits.parquet")
    hot_pages_df = streams.stream_dedup_hot_pages(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_same_rows(
        hot_pages_df, [(at(0), at(60), AVO, str(page), 2) for page in range(pages)]
    )
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == pages // 5 + 1


class FailOnceTable:
    """Table wrapper whose first append writes only one domain's rows and then fails."""

    def __init__(self, table):
        self.table, self.failed = table, False
        self.read_alongside = table.read_alongside
        self.outside_rebuilt = table.outside_rebuilt

    def append(self, df):
        if self.failed:
            return self.table.append(df)
        self.failed = True
        self.table.append(df.filter(df.server_name == AVO))
        raise OSError("storage went away")


@pytest.mark.parametrize("in_warehouse", [False, True])
def test_restart_completes_partially_written_batch(
    spark, feed, tables, run, tmp_path, in_warehouse
):
    table = tables.domain
    if in_warehouse:
        table = WarehouseTable(spark, "orc", str(tmp_path / "warehouse"), {})
        table.append(empty_table(spark, schemas.DOMAIN_MINUTE))
    failing_table = FailOnceTable(table)
    feed.add(edit(0), edit(1, domain=BRELO), edit(2, domain=BRELO), edit(130))
    with pytest.raises(StreamingQueryException, match="storage went away"):
        run.wait(
            processor.start_appending(domain_minutes(feed.stream), failing_table, run)
        )
    assert read_minute_totals(table) == [(0, 1)]

    feed.add(edit(5), edit(140), edit(300))
    run.wait(processor.start_appending(domain_minutes(feed.stream), failing_table, run))
    assert read_minute_totals(table) == [(0, 1), (0, 2), (120, 2)]


def test_retry_of_fully_written_batch_adds_no_files(spark, tables, tmp_path):
    batch_df = make_df(
        spark, [domain_minute_row(0), domain_minute_row(0, None)], schemas.DOMAIN_MINUTE
    )
    processor.append_once(
        tables.domain, batch_df, BatchContext("a-1", may_be_retry=False)
    )
    files_before_retry = list_parquet_files(tmp_path)
    processor.append_once(
        tables.domain, batch_df, BatchContext("a-1", may_be_retry=True)
    )
    assert list_parquet_files(tmp_path) == files_before_retry


def test_resumed_stream_does_not_append_to_backfilled_partition(
    spark, feed, tables, run
):
    feed.add(edit(0), edit(1))
    processor.run_processor_on_edits(feed.stream, *tables, run)
    backfill(tables, make_df(spark, [edit(0), edit(1)], schemas.EDIT))
    feed.add(edit(3600), edit(4000))
    processor.run_processor_on_edits(feed.stream, *tables, run)
    assert read_minute_totals(tables.domain) == [(0, 2), (3600, 1)]
    assert [row[4] for row in collect_sorted_rows(tables.page.read())] == [2]


@pytest.mark.parametrize("steps", ["append merge append", "merge append append"])
def test_backlog_merge_and_retried_batch_are_each_counted_once(spark, tables, steps):
    batch_df = make_df(
        spark, [domain_minute_row(0, None, total=5)], schemas.DOMAIN_MINUTE
    )
    for step in steps.split():
        if step == "merge":
            merge_backlog(
                tables.domain, make_df(spark, [edit(0, domain=None)], schemas.EDIT)
            )
        else:
            processor.append_once(
                tables.domain, batch_df, BatchContext("a-1", may_be_retry=True)
            )
    assert sum(edit_count for _, edit_count in read_minute_totals(tables.domain)) == 6


def test_live_job_uses_configured_topic_tables_and_checkpoint(spark, monkeypatch, live):
    calls = []
    monkeypatch.setattr(KafkaTopic, "stream", lambda *args: args)
    monkeypatch.setattr(processor, "run_processor", lambda *args: calls.append(args))
    schema = schemas.record(
        schemas.DOMAIN_MINUTE, page_title=schemas.STRING, edit_count=schemas.LONG
    )
    monkeypatch.setattr(WarehouseTable, "read", lambda _: empty_table(spark, schema))
    topic_uri = "kafka://broker.example:9092/edits"
    warehouse_uri = "warehouse://cloud/set.?method=direct"
    live_topic_to_warehouse(spark, "unused", topic_uri, warehouse_uri, live.checkpoint)
    subscription = (
        KafkaTopic(spark, "broker.example:9092", "edits"),
        live.checkpoint,
        "latest",
    )
    target_tables = WarehouseTable.pair(spark, "cloud", "set.", {"method": "direct"})
    assert calls == [(subscription, *target_tables, live)]
    with pytest.raises(ValueError, match="lasting checkpoint"):
        live_topic_to_warehouse(spark, "unused", topic_uri, warehouse_uri)


def test_processor_terminates_when_one_query_fails(spark, tables, live, tmp_path):
    feed = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    feed.add(message(0), message(1), message(200))
    with pytest.raises(StreamingQueryException, match="storage went away"):
        processor.run_processor(
            feed.stream, tables.domain, FailOnceTable(tables.page), live
        )
    assert not spark.streams.active


def test_processor_terminates_when_one_query_is_stopped(spark, tables, live, tmp_path):
    feed = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    domain_query, page_query = processor.start_processor(feed.stream, *tables, live)
    page_query.stop()
    live.wait(domain_query, page_query)
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("first", "second", "counted"),
    [("latest", "earliest", 1), ("earliest", "latest", 2)],
)
def test_checkpoint_overrides_starting_offsets(
    spark, tables, run, tmp_path, first, second, counted
):
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    for starting_offsets, event_times in {first: [0], second: [1, 200]}.items():
        topic.publish(
            make_df(spark, list(map(message, event_times)), schemas.MESSAGE),
            starting_offsets,
        )
        messages_df = topic.stream(run.checkpoint, starting_offsets)
        run.wait(processor.start_domain_counts(messages_df, tables.domain, run))
    assert read_minute_totals(tables.domain) == [(0, counted)]


def test_stream_can_start_on_empty_topic(spark, tables, live, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    query = processor.start_domain_counts(
        topic.stream(live.checkpoint), tables.domain, live
    )
    with stopping([query]):
        process_all_available([query])
        topic.publish(
            make_df(spark, [message(0), message(200)], schemas.MESSAGE), "first"
        )
        process_all_available([query])
    assert read_minute_totals(tables.domain) == [(0, 1)]


def test_router_persists_watermark_across_restarts(spark, feed, run, tmp_path):
    batches = [
        [edit(10), edit(130)],
        [edit(None)],
        [edit(59), edit(59), edit(65)],
        [edit(20)],
    ]
    for rows in batches:
        feed.add(*rows)
        router = LateEditRouter(spark, str(tmp_path / "routed"))
        run.wait(router.start(feed.stream, run))
    assert collect_sorted_rows(router.late()) == [
        (*edit(seconds), at(70)) for seconds in (20, 59, 59)
    ]
    assert collect_sorted_rows(router.on_time()) == [
        edit(10),
        edit(65),
        edit(130),
        edit(None),
    ]


def test_merging_quarantine_restores_dropped_late_edits(spark, tables, awkward_dir):
    tables.domain.replace(streams.stream_late_drop(spark, awkward_dir))
    merged_df = merge_backlog(
        tables.domain, streams.stream_late_quarantine(spark, awkward_dir)
    )
    assert {row[-1] for row in collect_sorted_rows(merged_df)} >= {"kept", "updated"}

    all_windows_df = domain_minutes(read_table(spark, awkward_dir, "article_edits"))
    finalized_df = all_windows_df.filter(
        all_windows_df.window_start <= collect_sorted_rows(merged_df)[-1][0]
    )
    assert_same_rows(tables.domain.read().drop("window_hour"), finalized_df)


def test_router_ignores_retried_batch(spark, tmp_path):
    router = LateEditRouter(spark, str(tmp_path))
    for _ in range(2):
        router.route(
            make_df(spark, [edit(0), edit(900)], schemas.EDIT),
            BatchContext("a-1", True),
        )
    assert (router.on_time().count(), router.late().count()) == (2, 0)


def test_clock_guard_records_rejection_reasons_and_uses_inclusive_bounds(
    spark, tables, run, tmp_path
):
    three_days = 3 * 86_400
    rejection_reasons = {
        61: "future",
        10**15: "future",
        -three_days - 1: "too old",
        None: "missing",
    }
    feed = FileStreamSource(spark, tmp_path, schemas.CHANGE)
    feed.add(
        *(
            change(seconds, arrived=0.9)
            for seconds in (-three_days, -1, 0, 60, *rejection_reasons)
        )
    )
    run_clock_guard(feed.stream, tables.domain, str(tmp_path / "quarantine"), run)
    assert read_minute_totals(tables.domain) == [(-three_days, 1), (-60, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine"))
    ) == collect_sorted_rows(
        [
            (*change(seconds, arrived=0.9), reason)
            for seconds, reason in rejection_reasons.items()
        ]
    )


def test_hourly_counts_resume_and_preserve_unaffected_partitions(
    spark, feed, run, tmp_path
):
    counts = HourlyCounts(spark, str(tmp_path / "hours"))
    feed.add(edit(0), edit(0, domain=None), edit(90_000, bot=True))
    run.wait(counts.start(feed.stream, run))
    next_day_files = {
        path for path in list_parquet_files(tmp_path / "hours") if "2024-03-06" in path
    }

    feed.add(edit(5, bot=None, arrived=95_000), edit(None))
    run.wait(counts.start(feed.stream, run))
    assert next_day_files and next_day_files < list_parquet_files(tmp_path / "hours")
    assert collect_sorted_rows(counts.read()) == [
        (at(0), AVO, 2, 0, 1, at(95_000)),
        (at(0), None, 1, 0, 1, at(0)),
        (at(90_000), AVO, 1, 1, 0, at(90_000)),
    ]


def test_retried_upsert_skips_already_updated_hours(spark, tmp_path):
    counts = HourlyCounts(spark, str(tmp_path))
    edits = [edit(0), edit(3600)]
    for edit_count in (1, 2, 2):
        counts.add(
            make_df(spark, edits[:edit_count], schemas.EDIT),
            BatchContext("a-1", may_be_retry=True),
        )
    assert [row[2] for row in collect_sorted_rows(counts.read())] == [1, 1]


def test_leaderboard_adds_finalized_windows_and_evicts_expired_pages(
    spark, feed, run, tmp_path
):
    steps = [
        ([edit(0, "A"), edit(1, "A"), edit(2, "B")], []),
        ([edit(3, "A"), edit(4, "B"), edit(120, "C")], [("A", 3), ("B", 2)]),
        (
            [edit(5, "B"), edit(121, "C"), edit(3600, "D")],
            [("A", 3), ("B", 2), ("C", 2)],
        ),
        ([edit(3601, "E")], [("C", 2)]),
        ([edit(9000, "F")], []),
    ]
    for rows, expected in steps:
        feed.add(*rows)
        leaderboard = PageLeaderboard(spark, str(tmp_path / "board"))
        run.wait(leaderboard.start(feed.stream, run))
        assert [row[2:] for row in collect_sorted_rows(leaderboard.read())] == expected


def test_leaderboard_storage_stays_bounded(spark, feed, live, tmp_path):
    leaderboard = PageLeaderboard(spark, str(tmp_path / "board"))
    with stopping([leaderboard.start(feed.stream, live)]) as queries:
        for hour in range(0, 10, 2):
            feed.add(edit(3600 * hour), edit(3600 * hour))
            process_all_available(queries)
            assert leaderboard.running_counts().count() == 1
    assert len(leaderboard.boards.paths()) == 3


@pytest.fixture
def emitted(spark, run, tmp_path):
    """Provide a function that resumes a stream and returns its cumulative output and state row count."""

    def run_and_collect(stream_df):
        query = run.start_log(stream_df, str(tmp_path / "log"))
        run.wait(query)
        output_df = spark.read.schema(stream_df.schema).parquet(str(tmp_path / "log"))
        return collect_sorted_rows(output_df), count_state_rows(query)

    return run_and_collect


def test_burst_spans_batches_and_gaps_of_exactly_five_minutes(feed, emitted):
    bursts_df = signals.page_bursts(feed.stream)
    feed.add(edit(0), edit(0), edit(300))
    assert emitted(bursts_df) == ([], 1)
    feed.add(edit(600, bot=True), edit(600, bot=None), edit(901), edit(960))
    assert emitted(bursts_df) == ([(AVO, "Page", at(0), at(900), 5, 1, 3)], 1)


def test_inactive_domain_is_reported_once_without_further_edits(feed, emitted):
    silences_df = signals.domain_silences(feed.stream)
    feed.add(edit(0, domain=BRELO), edit(1859))
    assert emitted(silences_df) == ([], 2)
    for seconds in (1860, 3000):
        feed.add(edit(seconds))
        assert emitted(silences_df) == ([(BRELO, at(0), at(1800))], 1)


def test_null_domain_edit_advances_surge_watermark(spark, feed, emitted):
    thresholds_df = spark.createDataFrame(
        [(AVO, 1), (None, 0)], "server_name string, threshold long"
    )
    feed.add(edit(0), edit(1), edit(2, domain=None), edit(120, domain=None))
    assert emitted(signals.surge_alerts(feed.stream, thresholds_df))[0] == [
        (at(0), AVO, 2, 1)
    ]


def test_join_matches_edit_arriving_before_page_creation_and_evicts_expired_state(
    spark, tmp_path, emitted
):
    feed = FileStreamSource(spark, tmp_path, schemas.CHANGE)
    joined_df = signals.new_page_edits(feed.stream)
    feed.add(change(30, change_id=2))
    assert emitted(joined_df)[0] == []
    feed.add(change(0, "new", 1), change(3600, change_id=3), change(3601), change(-1))
    matched_rows, _ = emitted(joined_df)
    assert [row[2:6] for row in matched_rows] == [
        (1, 2, at(0), 30),
        (1, 3, at(0), 3600),
    ]
    feed.add(change(20_000), change(20_001, "new"))
    assert emitted(joined_df) == (matched_rows, 2 * signals.JOIN_SALT_BUCKETS + 1)


def test_join_evicts_edit_state_without_new_page_creations(spark, tmp_path, emitted):
    feed = FileStreamSource(spark, tmp_path, schemas.CHANGE)
    joined_df = signals.new_page_edits(feed.stream)
    feed.add(change(0, "new"), *map(change, range(50)))
    assert emitted(joined_df)[1] == 2 * signals.JOIN_SALT_BUCKETS + 50
    feed.add(*(change(20_000 + 100 * i) for i in range(50)))
    assert emitted(joined_df)[1] == 1
