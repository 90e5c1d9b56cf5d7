"""Ranking and row numbering that avoid shuffling an unbounded group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    spark_partition_id,
)

from editpulse.sources.workspace import Workspace


def build_ranking_order(metric: Column | str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: `metric` descending, then `tie_breakers` ascending, all nulls last."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tie_breakers)]


def top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows, ranked in `place`. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked in `place`.

    Spark also applies this window group limit before the shuffle, so each upstream task sends
    at most `limit` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_position(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group and the group size as `group_rows`.

    The `bucket` column must split `order` into a bounded number of ascending ranges. Rows are
    numbered within their bucket and offset by the size of the preceding buckets, so only bucket
    counts are shuffled to a single task. `df` is scanned twice, and its `keys` must not be null.
    """
    group_window = Window.partitionBy(*keys)
    bucket_size = col("count")
    offsets = (
        df.groupBy(*keys, bucket)
        .count()
        .select(
            *keys,
            bucket,
            (F.sum(bucket_size).over(group_window.orderBy(bucket)) - bucket_size).alias(
                "position"
            ),
            F.sum(bucket_size).over(group_window).alias("group_rows"),
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order)) - 1
    )
    return df.join(offsets, [*keys, bucket]).withColumn(
        "position", col("position") + local_index
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a one-based global row number, `place`, to a DataFrame of any size.

    The range partitions are materialized because Spark would pick different bounds on a rescan.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = Workspace(df.sparkSession, "numbering").save(partitioned_df)
    row_number = (col("position") + 1).cast("int").alias("place")
    return with_position(partitioned_df, [], "range", order).select(
        *df.columns, row_number
    )
