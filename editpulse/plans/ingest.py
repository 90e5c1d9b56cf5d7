"""Ingestion jobs that publish feed or archived events to a topic and decode its messages."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from editpulse.operators import ingest
from editpulse.sources.capture import (
    INGEST_BATCH_BYTES,
    read_feed_files,
    read_table,
    stream_table,
)
from editpulse.sources.segments import save_snapshot
from editpulse.sources.topics import ParquetTopic
from editpulse.sources.workspace import resolve_output_dir
from editpulse.streaming.ingest import run_ingest
from editpulse.streaming.runtime import StreamRun


def ingest_feed_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = INGEST_BATCH_BYTES,
) -> DataFrame:
    """Stream the feed's article edits into a topic, and return all published messages."""
    root = resolve_output_dir(spark, output_dir, "ingest")
    topic = ParquetTopic(spark, f"{root}/topic")
    lines = stream_table(spark, data_dir, "feed_lines", batch_bytes)
    run_ingest(lines, topic, StreamRun(f"{root}/checkpoint"))
    return _cast_messages_to_string(topic.read(), "line_id")


def replay_changes_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay article edits from the archived change events to a topic, and return its messages."""
    topic = ParquetTopic(
        spark, f"{resolve_output_dir(spark, output_dir, 'refill')}/topic"
    )
    messages = ingest.messages_from_changes(
        read_table(spark, data_dir, "change_events")
    )
    topic.publish(messages, f"refill-{uuid4().hex}")
    return _cast_messages_to_string(topic.read(), "change_id")


def _cast_messages_to_string(messages: DataFrame, id_column: str) -> DataFrame:
    return messages.select(
        col("message_id").alias(id_column),
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
    )


def parse_feed_changes(
    spark: SparkSession,
    data_dir: str,
    text_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse and store all well-formed feed events as typed rows, not just article edits.

    Reads plain text from `text_files` if provided, and the captured feed otherwise.
    """
    if text_files:
        lines = read_feed_files(spark, text_files)
    else:
        lines = read_table(spark, data_dir, "feed_lines")
    return save_snapshot(
        ingest.parse_changes(lines), resolve_output_dir(spark, output_dir, "changes")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a typed edit. Unparseable values become null."""
    return ingest.decode_edits(read_table(spark, data_dir, "topic_messages"))
