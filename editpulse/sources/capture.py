"""Readers for a capture: a directory with one Parquet table per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from editpulse import schemas

TABLE_SCHEMAS = {
    "feed_lines": schemas.FEED_LINE,
    "topic_messages": schemas.MESSAGE,
    "change_events": schemas.CHANGE,
    "article_edits": schemas.EDIT,
    "domain_history": schemas.DOMAIN_MINUTE,
    "page_history": schemas.PAGE_MINUTE,
}

# Micro-batch size for ingesting a file backlog. Limits how much is reprocessed after a failure.
INGEST_BATCH_BYTES = 8 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def count_rows(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a captured table's row count, which Parquet provides without scanning any columns."""
    return read_table(spark, data_dir, name).count()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a captured table in one batch, or in batches of `batch_bytes`, oldest files first."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text feed files into the `feed_lines` schema."""
    return _as_feed_lines(spark.read.text(path))


def stream_feed_files(
    spark: SparkSession, path: str, batch_bytes: int = INGEST_BATCH_BYTES
) -> DataFrame:
    """Stream plain text feed files from a directory, oldest first."""
    return _as_feed_lines(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(path)
    )


def _as_feed_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert raw text lines to the `feed_lines` schema.

    Text files have no line IDs, so `line_id` is null. `arrived_at` is the file's modification time.
    """
    return raw_lines.select(
        lit(None).cast("long").alias("line_id"),
        col("value").alias("line_text"),
        col("_metadata.file_modification_time").alias("arrived_at"),
    )
