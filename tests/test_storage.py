"""Tests for table storage, versioning, maintenance operations and workspace cleanup."""

import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    raise_error,
    timestamp_seconds,
    unhex,
    unix_seconds,
)

from editpulse import schemas
from editpulse.operators import maintenance
from editpulse.plans.maintenance import define_warehouse_tables
from editpulse.plans.trends import domain_rollup
from editpulse.session import configured
from editpulse.sources import storage
from editpulse.sources.definitions import build_summary_definitions
from editpulse.sources.segments import SegmentStore
from editpulse.sources.tables import SummaryTables
from editpulse.sources.workspace import Workspace, get_shared_dir
from tests.captures import (
    AVO,
    BRELO,
    at,
    domain_minute_row,
    edit,
    make_df,
    page_minute_row,
    write_capture,
)
from tests.comparing import assert_same_rows, list_parquet_files, collect_sorted_rows

DAY = 86_400


@pytest.fixture
def tables(spark, tmp_path):
    return SummaryTables.under(spark, str(tmp_path))


def read_stored_rows(table):
    return collect_sorted_rows(table.read().drop("window_hour"))


def test_unwritten_table_is_empty(tables):
    assert tables.page.read().columns == [*schemas.PAGE_MINUTE.names, "window_hour"]
    assert read_stored_rows(tables.page) == []


def test_writes_sorted_utc_hour_partitions_in_any_time_zone(spark, tables):
    rows = [
        page_minute_row(60, "B"),
        page_minute_row(0, "A", BRELO),
        page_minute_row(120, "A"),
    ]
    rows += [page_minute_row(3600), page_minute_row(None)]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        tables.page.replace(make_df(spark, rows, schemas.PAGE_MINUTE))
    with configured(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert {row[-1] for row in collect_sorted_rows(tables.page.read())} == {
            at(0),
            at(3600),
            None,
        }

    (file,) = Path(tables.page.partition_folders()["2024-03-05 00:00:00"]).glob(
        "*.parquet"
    )
    pages = pq.ParquetFile(file).read(["server_name", "page_title"]).to_pylist()
    assert [tuple(page.values()) for page in pages] == [
        (AVO, "A"),
        (AVO, "B"),
        (BRELO, "A"),
    ]


def test_oversized_partition_is_written_by_multiple_tasks(spark, tables, tmp_path):
    start, end, *rest = map(lit, page_minute_row(0))
    skewed_df = spark.range(200_000, numPartitions=8).select(start, end, *rest)
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        tables.page.replace(skewed_df.toDF(*schemas.PAGE_MINUTE.names))
    assert len(list_parquet_files(tmp_path)) > 1
    assert tables.page.read().count() == 200_000


def test_replace_supersedes_all_existing_partitions(spark, tables):
    for rows in ([page_minute_row(0)], [page_minute_row(7200)], []):
        tables.page.replace(make_df(spark, rows, schemas.PAGE_MINUTE))
        assert read_stored_rows(tables.page) == rows
    assert len(tables.page.versions.superseded()) == 2


def test_failed_compaction_leaves_previous_version_readable(spark, tables):
    rows = [page_minute_row(0), page_minute_row(0), page_minute_row(0, edits=3)]
    tables.page.replace(make_df(spark, rows, schemas.PAGE_MINUTE))
    failing_df = tables.page.read().withColumn(
        "edit_count", raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        maintenance.compact_pages(tables.page, failing_df)
    assert read_stored_rows(tables.page) == rows

    maintenance.compact_pages(tables.page, tables.page.read())
    assert read_stored_rows(tables.page) == [page_minute_row(0, edits=5)]


def test_backfill_overwrites_only_affected_partitions_and_is_idempotent(spark, tables):
    maintenance.load(
        tables,
        make_df(
            spark,
            [domain_minute_row(-60), domain_minute_row(600)],
            schemas.DOMAIN_MINUTE,
        ),
        make_df(
            spark, [page_minute_row(-60), page_minute_row(600)], schemas.PAGE_MINUTE
        ),
    )
    for _ in range(2):
        maintenance.backfill(
            tables, make_df(spark, [edit(0), edit(1), edit(None)], schemas.EDIT)
        )
        assert read_stored_rows(tables.domain) == [
            domain_minute_row(-60),
            domain_minute_row(0, total=2, humans=2),
        ]
        assert read_stored_rows(tables.page) == [
            page_minute_row(-60),
            page_minute_row(0),
        ]


def test_corrected_backfill_clears_partition_without_hot_pages(spark, tables):
    for edit_count, hot_minutes in [
        (2, [page_minute_row(0)]),
        (1, []),
        (1, []),
        (2, [page_minute_row(0)]),
    ]:
        maintenance.backfill(
            tables, make_df(spark, [edit(0)] * edit_count, schemas.EDIT)
        )
        assert read_stored_rows(tables.domain) == [
            domain_minute_row(0, total=edit_count, humans=edit_count)
        ]
        assert read_stored_rows(tables.page) == hot_minutes


def test_repair_clears_hours_without_edits_and_deduplicates_redeliveries(spark, tables):
    existing_rows = [domain_minute_row(3600 * hour, total=9) for hour in range(3)]
    tables.domain.replace(make_df(spark, existing_rows, schemas.DOMAIN_MINUTE))
    archive_df = make_df(
        spark, [edit(-1), edit(0), edit(0, arrived=50), edit(7200)], schemas.EDIT
    )
    maintenance.repair(tables, archive_df, at(0), at(7200))
    assert (read_stored_rows(tables.domain), read_stored_rows(tables.page)) == (
        [domain_minute_row(0), existing_rows[2]],
        [],
    )
    with pytest.raises(ValueError, match="whole UTC hours"):
        maintenance.repair(tables, archive_df, at(60), at(7200))


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows Spark reads from it."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        read_counter.add(1)
        return row

    return df.rdd.map(count_row).toDF(df.schema), read_counter


def test_repair_reads_archive_once_and_leaves_nothing_cached(spark, tables):
    archive_df, read_counter = with_read_counter(
        make_df(spark, [edit(0), edit(1), edit(3600)], schemas.EDIT)
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for repair_count in (1, 2):
        maintenance.repair(tables, archive_df, at(0), at(7200))
        assert read_counter.value == 3 * repair_count
        assert read_stored_rows(tables.page) == [page_minute_row(0)]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_rebuild_evaluates_input_once(spark, tables):
    tables.page.replace(
        make_df(
            spark, [page_minute_row(60), page_minute_row(3600)], schemas.PAGE_MINUTE
        )
    )
    df, read_counter = with_read_counter(
        make_df(spark, [page_minute_row(0)], schemas.PAGE_MINUTE)
    )
    tables.page.rebuild(tables.page.periods_of(tables.page.read()), df)
    assert (read_stored_rows(tables.page), read_counter.value) == (
        [page_minute_row(0)],
        1,
    )


def test_repair_preserves_null_keys_and_distinct_edits_with_same_id(spark, tables):
    null_key_edits = [
        edit(0, None, None, bot=None, user=user) for user in (None, None, "Ana")
    ]
    archive_df = make_df(
        spark, [*null_key_edits, edit(0), edit(0, bot=True), edit(None)], schemas.EDIT
    )
    maintenance.repair(tables, archive_df, at(0), at(7200))
    assert read_stored_rows(tables.domain) == [
        domain_minute_row(0, total=2, bots=1, humans=1),
        domain_minute_row(0, None, total=2, humans=0),
    ]
    assert read_stored_rows(tables.page) == [
        page_minute_row(0),
        page_minute_row(0, None, None),
    ]

    maintenance.repair(tables, archive_df.limit(0), at(0), at(7200))
    for table in tables:
        assert (read_stored_rows(table), list(table.partition_folders())) == (
            [],
            ["2024-03-05 00:00:00"],
        )


def test_concurrent_writes_use_same_parquet_timestamp_type(
    spark, tables, tmp_path, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    replace_pages = tables.page.replace

    def write_pages_last(writer, path, **options):
        while tables.page.root in path and not tables.domain.versions.latest():
            time.sleep(0.05)
        time.sleep(0.5)
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_pages_last)
    monkeypatch.setattr(
        tables.page, "replace", lambda df: time.sleep(0.2) or replace_pages(df)
    )
    domain_df = make_df(spark, [domain_minute_row(0)], schemas.DOMAIN_MINUTE)
    maintenance.load(
        tables, domain_df, make_df(spark, [page_minute_row(0)], schemas.PAGE_MINUTE)
    )
    files = map(pq.ParquetFile, list_parquet_files(tmp_path))
    assert [file.schema.column(0).physical_type for file in files] == ["INT64", "INT64"]


def test_warehouse_definitions_match_table_layouts(spark, awkward_dir):
    rows = collect_sorted_rows(
        define_warehouse_tables(spark, awkward_dir, "my-project.set", page_table="hot")
    )
    assert [row[2] for row in rows[:6]] == schemas.DOMAIN_MINUTE.names
    assert [row[:7] for row in rows[6:]] == [
        ("page", 1, "window_start", "TIMESTAMP", "HOUR", None, 3),
        ("page", 2, "window_end", "TIMESTAMP", None, None, 3),
        ("page", 3, "server_name", "STRING", None, 1, 3),
        ("page", 4, "page_title", "STRING", None, 2, 3),
        ("page", 5, "edit_count", "INT64", None, None, 3),
    ]
    [statement] = {" ".join(row[7].split()) for row in rows[6:]}
    assert statement.startswith(
        "CREATE OR REPLACE TABLE `my-project.set.hot` ( window_start TIME"
    )
    clauses = [
        "edit_count INT64 )",
        "(window_start, HOUR)",
        "BY server_name, page_title",
        "3 DAY",
    ]
    assert all(clause in statement for clause in clauses)


def test_table_definition_validates_schema_values_and_dataset_name(spark):
    domain_definition, page_definition = build_summary_definitions("set", expiry_days=3)
    df = make_df(
        spark, [page_minute_row(0), page_minute_row(None, None)], schemas.PAGE_MINUTE
    )
    assert page_definition.check(df) == 0
    assert (
        page_definition.check(
            df.withColumn("window_end", timestamp_seconds(lit(10**12)))
        )
        == 2
    )
    with pytest.raises(ValueError, match="cannot hold rows"):
        domain_definition.check(df)
    with pytest.raises(ValueError, match="not a dataset"):
        build_summary_definitions("set` (x INT64); --", expiry_days=3)


def test_warehouse_incompatible_rows_are_quarantined(spark, empty_dir, tmp_path):
    # The out-of-range timestamp and invalid UTF-8 title are synthetic test values.
    invalid_timestamp = timestamp_seconds(lit(10**12))
    invalid_title = unhex(lit("FF")).cast("string")
    domain_df = make_df(spark, [domain_minute_row(0)] * 2, schemas.DOMAIN_MINUTE)
    page_df = make_df(spark, [page_minute_row(0)], schemas.PAGE_MINUTE)
    domain_df = domain_df.union(domain_df.withColumn("window_end", invalid_timestamp))
    page_df = page_df.union(page_df.withColumn("page_title", invalid_title))
    domain_df.write.parquet(f"{tmp_path}/domain_history.parquet")
    page_df.write.parquet(f"{tmp_path}/page_history.parquet")
    output_dir = f"{tmp_path}/output"

    def read_quarantined_values():
        invalid_domain_df = SegmentStore(
            spark, f"{output_dir}/quarantine/domain"
        ).read_latest(domain_df.schema)
        invalid_page_df = SegmentStore(
            spark, f"{output_dir}/quarantine/page"
        ).read_latest(page_df.schema)
        window_end_df = invalid_domain_df.select(unix_seconds("window_end"))
        return collect_sorted_rows(window_end_df), collect_sorted_rows(
            invalid_page_df.select(F.hex("page_title"))
        )

    definitions = collect_sorted_rows(
        define_warehouse_tables(spark, str(tmp_path), output_dir=output_dir)
    )
    assert read_quarantined_values() == ([(10**12,)] * 2, [("FF",)])
    assert (
        collect_sorted_rows(
            define_warehouse_tables(spark, empty_dir, output_dir=output_dir)
        )
        == definitions
    )
    assert read_quarantined_values() == ([], [])


def test_backlog_merge_is_idempotent_and_preserves_unaffected_partitions(
    spark, tables, tmp_path
):
    history = [
        domain_minute_row(-60),
        domain_minute_row(0, None),
        domain_minute_row(60),
        domain_minute_row(None),
    ]
    tables.domain.replace(make_df(spark, history, schemas.DOMAIN_MINUTE))
    unaffected_files = {
        path for path in list_parquet_files(tmp_path) if "2024-03-05" not in path
    }
    first_df = make_df(spark, [edit(0, domain=None), edit(0)], schemas.EDIT)
    second_df = make_df(
        spark, [edit(0, domain=None, edit_id=1), edit(0, edit_id=2)], schemas.EDIT
    )

    merged_rows = collect_sorted_rows(
        maintenance.merge_backlog(tables.domain, first_df)
    )
    assert [row[-1] for row in merged_rows] == [
        "kept",
        "inserted",
        "updated",
        "kept",
        "kept",
    ]
    maintenance.merge_backlog(tables.domain, second_df)
    files_before_retry = list_parquet_files(tmp_path)
    maintenance.merge_backlog(tables.domain, first_df.orderBy("server_name"))

    assert len(
        unaffected_files
    ) == 2 and unaffected_files < files_before_retry == list_parquet_files(tmp_path)
    assert [row[3] for row in read_stored_rows(tables.domain)] == [1, 2, 3, 1, 1]


def test_partition_expires_when_its_hour_ends_by_cutoff(spark):
    workspace = Workspace(spark, "expiry")
    table = SummaryTables.under(spark, workspace.root).domain
    rows = [domain_minute_row(seconds) for seconds in (-3601, -1, 0, None)]
    table.replace(make_df(spark, rows, schemas.DOMAIN_MINUTE))
    for as_of, expected in [
        (3 * DAY - 1, rows[1:]),
        (3 * DAY, rows[2:]),
        (3 * DAY, rows[2:]),
    ]:
        maintenance.expire(table, at(as_of), workspace.remove)
        assert read_stored_rows(table) == expected


def test_extreme_timestamps_are_stored_and_expire_chronologically(spark):
    workspace = Workspace(spark, "expiry")
    table = SummaryTables.under(spark, workspace.root).page
    far_past, far_future = -3600 * 10**8, 3600 * 10**8
    window_starts = explode(
        array(*(timestamp_seconds(lit(x)) for x in (far_past, far_future)))
    )
    minute_df = make_df(spark, [page_minute_row(0)], schemas.PAGE_MINUTE)
    table.replace(minute_df.withColumn("window_start", window_starts))
    assert collect_sorted_rows(table.read().select(unix_seconds("window_hour"))) == [
        (far_past,),
        (far_future,),
    ]
    maintenance.expire(table, at(0), workspace.remove, timedelta(0))
    assert collect_sorted_rows(table.read().select(unix_seconds("window_hour"))) == [
        (far_future,)
    ]


def test_daily_rollups_are_retained_after_minute_rows_expire(spark, tmp_path):
    minute_rows = [
        domain_minute_row(0),
        domain_minute_row(7200),
        domain_minute_row(DAY),
    ]
    full_dir = write_capture(tmp_path / "whole", domain_history=minute_rows)
    partly_expired_dir = write_capture(
        tmp_path / "later", domain_history=minute_rows[1:]
    )
    rollup_dir = str(tmp_path / "rollup")
    expected = collect_sorted_rows(
        domain_rollup(spark, full_dir, output_dir=rollup_dir)
    )
    assert_same_rows(
        domain_rollup(spark, partly_expired_dir, at(DAY), rollup_dir), expected
    )


def test_workspace_refuses_to_remove_external_paths(spark, tmp_path):
    workspace = Workspace(spark, "guarded")
    for path in (
        str(tmp_path),
        workspace.root,
        f"{workspace.root}-2/x",
        workspace.path("../x"),
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            workspace.remove(path)
    assert tmp_path.exists()


def test_workspace_finish_removes_intermediate_results(spark):
    workspace = Workspace(spark, "tidy")
    assert workspace.finish(workspace.save(workspace.save(spark.range(3)))).count() == 3
    assert storage.list_child_names(spark, workspace.root, "step-") == ["step-2"]


def fake_cluster_session(conf, master="yarn"):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session({}))


def test_local_mode_uses_default_shared_dir_without_changing_session_conf():
    session = fake_cluster_session({}, master="local[2]")
    assert get_shared_dir(session) == get_shared_dir(session) and not session.conf
