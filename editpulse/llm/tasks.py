"""Helpers for running vectorized code in Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editpulse.llm.shipping import distribute_package

Columns = Sequence[pa.Array | np.ndarray | list]
TextBatchFunction = Callable[[pa.Array], Columns]

# Processing text uses tens of times its size in memory, so limit the bytes per chunk.
TEXT_BYTES_PER_STEP = 2 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must yield columns in `schema` order."""
    schema = _to_nullable_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    distribute_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: TextBatchFunction,
    added_schema: str,
    chunk_bytes: int = TEXT_BYTES_PER_STEP,
) -> DataFrame:
    """Replace `text` with the columns in `added_schema`, which `func` computes for each row."""
    passthrough = [name for name in df.columns if name != "text"]

    def append_columns(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in _split_batch_by_bytes(batch, chunk_bytes):
            yield [*chunk.select(passthrough).columns, *func(chunk["text"])]

    schema = StructType(
        [*(df.schema[name] for name in passthrough), *_to_nullable_schema(added_schema)]
    )
    return map_batches(
        df.withColumn("text", make_valid_utf8("text")), append_columns, schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray],
    result_type: str,
    chunk_bytes: int,
) -> Callable[[Column], Column]:
    """Wrap `func` in an Arrow UDF so that only the text column is serialized to Python."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = _split_batch_by_bytes(pa.record_batch({"text": texts}), chunk_bytes)
        return pa.array(np.concatenate([func(chunk["text"]) for chunk in chunks]))

    distribute_package(spark)
    return lambda text: apply(make_valid_utf8(text))


def flat_map_texts(
    df: DataFrame,
    func: TextBatchFunction,
    schema: str,
    chunk_bytes: int = TEXT_BYTES_PER_STEP,
) -> DataFrame:
    """Apply `func` to each chunk of the `text` column, producing any number of output rows."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            func(chunk["text"]) for chunk in _split_batch_by_bytes(batch, chunk_bytes)
        )

    return map_batches(
        df.select(make_valid_utf8("text").alias("text")), process_batch, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each group as a single Arrow batch. The caller must bound the group size."""
    schema = _to_nullable_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(group.combine_chunks().to_batches()[0])), schema=arrow_schema
        )

    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _to_nullable_schema(schema: str | StructType) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _split_batch_by_bytes(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks exceeding `chunk_bytes` by at most one text."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, count in zip(starts, counts, strict=True):
        yield batch.slice(start, count)
