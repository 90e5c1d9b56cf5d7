"""The topic between ingest and the processor, backed by Kafka or a Parquet directory.

Both implementations use the `schemas.MESSAGE` schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from editpulse import schemas
from editpulse.session import cached
from editpulse.sources import storage
from editpulse.sources.segments import SEGMENT_COLUMN, SegmentStore

StartingPosition = Literal["earliest", "latest"]


class Topic(Protocol):
    """A message log keyed by domain that preserves arrival order within each key."""

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish one batch of messages. `batch_key` is stable across retries."""

    def stream(
        self, checkpoint_dir: str, starting_position: StartingPosition = "latest"
    ) -> DataFrame:
        """Stream the topic. `starting_position` applies only until a position is checkpointed."""


def _with_read_order(messages: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add a `read_order` tiebreaker for equal arrival times. Also return the sort columns."""
    indexed_df = messages.withColumn("read_order", monotonically_increasing_id())
    return indexed_df, ["msg_key", "arrived_at", "message_id", "read_order"]


class ParquetTopic:
    """A topic stored as Parquet files, with one segment per published batch.

    Counts do not depend on the order within a batch, so a topic read only by the processor can
    use `ordered=False` to avoid caching and shuffling on write.
    """

    def __init__(self, spark: SparkSession, root: str, ordered: bool = True) -> None:
        self.spark = spark
        self.ordered = ordered
        self.segments = SegmentStore(spark, root)

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch exactly once, sorted by key and arrival time if `ordered` is set.

        The sort uses range partitioning, which keeps each domain's messages contiguous and in
        order while spreading a very large domain across consecutive files and tasks.
        """
        if self.segments.holds(batch_key):
            return
        if not self.ordered:
            with self.segments.publish(batch_key) as staging_path:
                messages.select(*schemas.MESSAGE.names).write.parquet(staging_path)
            return
        with cached(messages), self.segments.publish(batch_key) as staging_path:
            if not messages.isEmpty():
                indexed_df, sort_columns = _with_read_order(messages)
                indexed_df.orderBy(*sort_columns).select(
                    *schemas.MESSAGE.names
                ).write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.segments.read_all(schemas.MESSAGE)

    def stream(
        self, checkpoint_dir: str, starting_position: StartingPosition = "latest"
    ) -> DataFrame:
        """Stream the segments after the position saved in `checkpoint_dir` on the first start.

        The position is a partition filter, so skipped files are never opened. Segments are read
        in full: their files are split by key, so reading one first would make the others late.
        """
        root = self.segments.root
        positions = {"earliest": "", "latest": self.segments.latest_name()}
        start_after = storage.get_or_store_value(
            self.spark, f"{checkpoint_dir}/topic_position", positions[starting_position]
        )
        storage.make_dirs(self.spark, root)
        schema = schemas.record(schemas.MESSAGE, **{SEGMENT_COLUMN: schemas.STRING})
        messages = self.spark.readStream.schema(schema).parquet(root)
        return messages.filter(col(SEGMENT_COLUMN) > start_after).drop(SEGMENT_COLUMN)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Spark's Kafka connector must be on the classpath.

    `options` are passed through to the connector. `minPartitions` splits a very large domain's
    partition across tasks, and `maxOffsetsPerTrigger` limits the batch size after downtime.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch at least once. The connector cannot deduplicate retries by `batch_key`."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def stream(
        self, checkpoint_dir: str, starting_position: StartingPosition = "latest"
    ) -> DataFrame:
        """Subscribe to the topic. Spark tracks the offsets in each query's checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(starting_position)
        )
        return from_kafka_records(reader.load())

    def reader_options(self, starting_position: StartingPosition) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": starting_position,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at `kafka://servers/name?option=value`. Any other URI is a directory."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return ParquetTopic(spark, uri)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to sorted Kafka records. Per-key ordering requires one task per key."""
    indexed_df, sort_columns = _with_read_order(messages)
    sorted_df = indexed_df.repartition("msg_key").sortWithinPartitions(*sort_columns)
    return sorted_df.select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema."""
    return records.select("offset", "key", "value", "timestamp").toDF(
        *schemas.MESSAGE.names
    )
