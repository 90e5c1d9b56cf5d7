"""Tests for feed ingestion and topic message decoding. The corrupted lines are synthetic."""

import json
import os
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from editpulse import schemas
from editpulse.operators import ingest
from editpulse.plans.ingest import ingest_feed_to_topic, parse_feed_changes
from editpulse.session import configured
from editpulse.sources.capture import read_table, stream_feed_files
from editpulse.sources.topics import (
    ParquetTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from editpulse.streaming.ingest import run_ingest
from editpulse.streaming.runtime import StreamRun
from tests.captures import (
    AVO,
    BRELO,
    make_arrow_table,
    at,
    event_json,
    make_df,
    message,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_rows


def read_topic_titles(topic):
    return sorted(
        json.loads(value)["title"] for _, _, value, _ in collect_rows(topic.read())
    )


def test_classify_lines_assigns_first_matching_outcome(spark):
    outcomes = {
        f"data: {event_json()}": "kept",
        f"data:  {event_json(server_name='notlorepedia.example.net', bot='yes')} ": "kept",
        f"data: {event_json(timestamp=None)}".replace("lore", "\\u006core"): "kept",
        None: "not_data",
        f"data:{event_json()}": "not_data",
        f"Data: {event_json()}": "not_data",
        "data: ": "malformed",
        f"data: {event_json()}event: message": "malformed",
        "data: {}": "other_site",
        f"data: {event_json(server_name=AVO.upper(), type='log')}": "other_site",
        f"data: {event_json(server_name=[AVO])}": "other_site",
        f"data: {event_json(type='new', namespace=1)}": "not_edit",
        f"data: {event_json(namespace='0')}": "not_article",
        f"data: {event_json(namespace=0.0)}": "not_article",
        f"data: {event_json(namespace=False)}": "not_article",
    }
    lines = make_df(spark, [(0, text, at(0)) for text in outcomes], schemas.FEED_LINE)
    assert (
        dict(
            collect_sorted_rows(
                ingest.classify_lines(lines).select("line_text", "outcome")
            )
        )
        == outcomes
    )


def test_replayed_changes_decode_to_archived_values(spark, awkward_dir):
    changes = read_table(spark, awkward_dir, "change_events")
    decoded = ingest.decode_edits(ingest.messages_from_changes(changes)).drop(
        "event_time"
    )
    article_edits = changes.filter(
        "server_name LIKE '%lorepedia.example%' AND change_type = 'edit' AND page_namespace = 0"
    )
    assert_same_rows(decoded, article_edits.select("change_id", *ingest.EDIT_COLUMNS))


def test_out_of_range_timestamp_decodes_to_null(spark):
    messages = make_df(spark, [message(0, timestamp=2**63 - 1)], schemas.MESSAGE)
    decoded = ingest.decode_edits(messages).select("epoch_seconds", "event_time")
    assert collect_sorted_rows(decoded) == [(2**63 - 1, None)]


def test_changes_are_parsed_from_text_files(spark, tmp_path):
    lines = ["event: message", f"data: {event_json(type='log')}", "", "data: {"]
    (tmp_path / "feed.txt").write_bytes(
        "\n".join(lines).encode() + b'\ndata: {"title":"\xff"}'
    )
    changes = parse_feed_changes(spark, "unused", text_files=str(tmp_path))
    assert collect_sorted_rows(changes) == [
        (AVO, "log", 0, False, "Page", "Ana", at(0).timestamp())
    ]


def test_ingest_resumes_from_checkpoint_and_preserves_line_order(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    for name, titles in {"first": "ZAM", "second": "", "third": "B"}.items():
        (feed_dir / name).write_text(
            ":ok\n" + "".join(f"data: {event_json(title=x)}\n" for x in titles)
        )
        run_ingest(
            stream_feed_files(spark, str(feed_dir)),
            topic,
            StreamRun(str(tmp_path / "state")),
        )

    segments = [
        pq.read_table(path)["msg_value"].to_pylist() for path in topic.segments.paths()
    ]
    assert ["".join(json.loads(x)["title"] for x in values) for values in segments] == [
        "ZAM",
        "B",
    ]


def test_backlog_is_split_into_batches_preserving_order_per_domain(spark, tmp_path):
    (tmp_path / "feed_lines.parquet").mkdir()
    for name, line_ids in {"c": [1, 0], "b": [3, 2], "a": [5, 4]}.items():
        path = tmp_path / "feed_lines.parquet" / f"{name}.parquet"
        lines = [
            (line_id, f"data: {event_json(line_id)}", at(line_id))
            for line_id in line_ids
        ]
        pq.write_table(make_arrow_table(lines, schemas.FEED_LINE), path)
        os.utime(path, (at(line_ids[0]).timestamp(),) * 2)
    ingest_feed_to_topic(spark, str(tmp_path), str(tmp_path / "out"), batch_bytes=1)
    segments = ParquetTopic(spark, str(tmp_path / "out" / "topic")).segments.paths()
    published_ids = [
        pq.read_table(segment)["message_id"].to_pylist() for segment in segments
    ]
    assert published_ids == [[0, 1], [2, 3], [4, 5]]


def test_publish_is_idempotent_per_batch_key(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path))
    for title, batch_key in [("A", "old-0"), ("A", "old-0"), ("B", "new-0")]:
        topic.publish(
            make_df(spark, [message(0, title=title)], schemas.MESSAGE), batch_key
        )
    assert read_topic_titles(topic) == ["A", "B"]


def test_skewed_domain_is_split_across_files_but_stays_contiguous_and_sorted(
    spark, tmp_path
):
    rows = [message(-n, n, AVO if n % 10 else BRELO) for n in range(2000)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ParquetTopic(spark, str(tmp_path)).publish(
            make_df(spark, rows, schemas.MESSAGE), "only"
        )
    rows_by_file = [
        collect_rows(pq.ParquetFile(x).read())
        for x in sorted(tmp_path.glob("*/*.parquet"))
    ]
    assert max(map(len, rows_by_file)) < len(rows) / 2
    assert sum(rows_by_file, []) == sorted(rows, key=lambda row: (row[1], row[3]))


def test_kafka_records_are_partitioned_by_key_and_sorted_by_arrival(spark):
    rows = [message(-n, n, AVO if n % 3 else BRELO) for n in range(90)]
    records = to_kafka_records(make_df(spark, rows, schemas.MESSAGE))
    assert records.dtypes == [("key", "binary"), ("value", "binary")]
    partitioned_rows = collect_rows(records.select(spark_partition_id(), "*"))
    actual = [
        [row[2] for row in group]
        for _, group in groupby(partitioned_rows, key=lambda row: row[:2])
    ]
    expected = [
        [row[2] for row in rows[::-1] if row[1] == key.encode()] for key in (AVO, BRELO)
    ]
    assert sorted(actual) == sorted(expected)


def test_kafka_records_convert_to_message_schema(spark):
    offset, key, value, arrived_at = message(0, 41)
    schema = "key binary, value binary, topic string, offset long, timestamp timestamp"
    records = spark.createDataFrame([(key, value, "edits", offset, arrived_at)], schema)
    assert from_kafka_records(records).schema == schemas.MESSAGE
    assert collect_sorted_rows(from_kafka_records(records)) == [message(0, 41)]


def test_kafka_options_include_topic_and_extra_options(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "edits", {"minPartitions": "64"})
    common = {"kafka.bootstrap.servers": "broker.example:9092", "minPartitions": "64"}
    assert topic.writer_options() == {**common, "topic": "edits"}
    subscription = {"subscribe": "edits", "startingOffsets": "latest"}
    assert topic.reader_options("latest") == {**common, **subscription}
