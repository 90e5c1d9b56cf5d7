"""End-to-end CLI tests, from feed ingestion to report output."""

from pathlib import Path

import pytest

from editpulse import cli, schemas
from editpulse.sources.tables import SummaryTables
from editpulse.sources.topics import ParquetTopic, KafkaTopic, open_topic
from tests.captures import (
    AVO,
    BRELO,
    at,
    domain_minute_row,
    edit,
    event_json,
    make_df,
    message,
    page_minute_row,
    write_capture,
)
from tests.comparing import list_parquet_files, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns stdout."""

    def run_command(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("tables", ["@tables", "warehouse://orc/@?compression=zlib"])
def test_pipeline_builds_dashboard_from_feed_files(run, tmp_path, tables):
    (tmp_path / "feed").mkdir()
    lines = [
        f"data: {event_json(seconds, title='Big_news')}\n" for seconds in (0, 1, 2, 200)
    ]
    (tmp_path / "feed" / "lines.txt").write_text("".join(lines))
    run("ingest --feed @feed --topic @topic --checkpoint @ingest")
    run(
        f"process --topic @topic --tables {tables} --checkpoint @process --starting earliest"
    )
    run(f"refresh --tables {tables} --dashboard @dashboard --as-of 2024-03-05T00:30")
    assert f"|1|{AVO}|Big_news|3|" in run(
        "show top_pages --dashboard @dashboard"
    ).replace(" ", "")
    assert run("superseded @topic") == ""


def test_millisecond_timestamp_is_quarantined_without_dropping_later_events(
    spark, run, tmp_path
):
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    invalid = message(2, timestamp=int(at(2).timestamp()) * 1000)
    batches = [
        [message(0), message(1), invalid],
        [message(300), message(301), message(900)],
    ]
    for batch_id, messages in enumerate(batches):
        topic.publish(make_df(spark, messages, schemas.MESSAGE), str(batch_id))
        options = "--checkpoint @state --starting earliest --quarantine @faulty"
        run(f"process --topic @topic --tables @tables {options}")
    for table in SummaryTables.under(spark, str(tmp_path / "tables")):
        assert [row[0] for row in collect_sorted_rows(table.read())] == [at(0), at(300)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "faulty"))) == [
        (*invalid, "future")
    ]


def test_one_refresh_serves_all_panels_without_rereading_tables(run, tmp_path):
    edits = [edit(0, "Big_news", edit_id=n) for n in range(3)]
    edits += [edit(0, "Small_talk", BRELO, bot=True, edit_id=n) for n in range(2)]
    write_capture(tmp_path / "archive", article_edits=edits)
    time_range = "--start 2024-03-05T00:00 --end 2024-03-05T01:00"
    run(f"repair --edits @archive/article_edits.parquet --tables @tables {time_range}")
    run("refresh --tables @tables --dashboard @dashboard --as-of 2024-03-05T00:30")
    for file in list_parquet_files(tmp_path / "tables"):
        Path(file).write_bytes(b"damaged on purpose for this test")

    def show_rows(view):
        return run(f"show {view} --dashboard @dashboard").replace(" ", "").split()[3:-1]

    assert show_rows("share") == ["|1|Bots|2|0.4|", "|2|Humans|3|0.6|"]
    assert show_rows("podium") == [f"|{AVO}|1|Bignews|3|", f"|{BRELO}|2|Smalltalk|2|"]
    assert show_rows("picker") == [f"|1|{AVO}|", f"|2|{BRELO}|"]
    assert show_rows(f"leaderboard --domain {BRELO}") == [f"|{BRELO}|1|Smalltalk|2|"]


def test_define_prints_warehouse_ddl(run):
    ddl = run("define --dataset edits --expiry-days 30")
    assert "`edits.page_minutes`" in ddl and ddl.count("INTERVAL 30 DAY") == 2


def test_backfill_merge_compact_and_list_expired_partitions(spark, run, tmp_path):
    write_capture(tmp_path / "archive", article_edits=[edit(0), edit(1), edit(3600)])
    write_capture(tmp_path / "late", article_edits=[edit(2)])
    run("backfill --edits @archive/article_edits.parquet --tables @tables")
    run("merge --edits @late/article_edits.parquet --tables @tables")
    run("compact --tables @tables")
    domains, pages = SummaryTables.under(spark, str(tmp_path / "tables"))
    assert collect_sorted_rows(domains.read())[0] == (
        *domain_minute_row(0, total=3, humans=3),
        at(0),
    )
    assert collect_sorted_rows(pages.read()) == [(*page_minute_row(0), at(0))]

    files_before = list_parquet_files(tmp_path)
    expired = run("expired --tables @tables --as-of 2024-03-08T01:30").splitlines()
    assert [Path(path).name for path in expired] == [
        "window_hour=2024-03-05 00%3A00%3A00"
    ] * 2
    assert (
        run("superseded @tables/page_minutes").splitlines()
        == pages.versions.paths()[:1]
    )
    assert list_parquet_files(tmp_path) == files_before


def test_query_prints_or_writes_results(spark, run, tmp_path, sample_dir):
    assert "Humans" in run(f"query editor_share --data {sample_dir}")
    run(f"query editor_share --data {sample_dir} --output @share")
    assert spark.read.parquet(str(tmp_path / "share")).count() == 2


def test_set_option_passes_keyword_arguments_to_query(run, sample_dir):
    assert "Humans" not in run(
        f"query editor_share --data {sample_dir} --set as_of=2030-01-01"
    )
    with pytest.raises(SystemExit, match="no setting domain"):
        run(f"query editor_share --data {sample_dir} --set domain={AVO}")


def test_parses_servers_topic_and_options_from_kafka_uri(spark):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/edits?minPartitions=64"
    )
    servers = "a.example:9092,b.example:9092"
    assert topic == KafkaTopic(spark, servers, "edits", {"minPartitions": "64"})
