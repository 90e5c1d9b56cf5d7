"""Skew-aware window operations over each key's time-ordered events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    struct,
    xxhash64,
)

from editpulse.functions.times import MINUTE, time_bucket_index
from editpulse.session import get_shuffle_partitions

# Skewed keys are split into time slices of this length to spread them across tasks.
TIME_SLICE = 10 * MINUTE

# A key is skewed if it would fill more than this fraction of an average shuffle partition.
_BUSY_SHARE = 0.1

# Keys are counted in hash buckets; use enough to keep the average far below the skew threshold.
_BUCKETS_PER_PARTITION = 100


def window_by_keys(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys`, which are given from coarsest to finest.

    Spark sorts fastest when the first key's prefix bytes differ, so the finest key goes first.
    """
    return Window.partitionBy(*reversed(keys))


def with_lags(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Select distinct `keys` and `order` values and add structs `previous_1` to `previous_<depth>`.

    Applies `lag` to the `carry` columns, partitioned by `keys` and sorted by `order`, which must
    start with a non-null timestamp. A non-skewed key goes to one task and is shuffled once. Only
    skewed keys incur the cost of time slicing. `events` is scanned up to three times.
    """
    non_skewed, skewed = _split_skewed_keys(events.select(*keys, *order), keys)
    key_window = window_by_keys(*keys).orderBy(*order)
    # Deduplicate using ties in the sort that `lag` already needs; `distinct` would add a shuffle.
    is_first = row_number().over(key_window) == rank().over(key_window)
    deduplicated = (
        non_skewed.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )
    lagged = deduplicated.withColumns(_build_lag_columns(carry, depth, key_window))
    return lagged.unionByName(
        _with_lags_by_time_slice(skewed, keys, order, carry, depth)
    )


def _split_skewed_keys(
    events: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split events into (non-skewed, skewed) by the size of their key's hash bucket.

    Regardless of data volume, fewer than `1 / _BUSY_SHARE` buckets per shuffle partition can be
    skewed, so their IDs are safe to broadcast.
    """
    num_partitions = get_shuffle_partitions(events.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_PARTITION))
    avg_partition_size = F.sum("count").over(Window.partitionBy()) / num_partitions
    skewed_buckets = broadcast(
        events.groupBy(bucket.alias("bucket"))
        .count()
        .withColumn("share", col("count") / avg_partition_size)
        .filter(col("share") > _BUSY_SHARE)
        .select("bucket")
    )
    is_skewed = bucket == col("bucket")
    return events.join(skewed_buckets, is_skewed, "left_anti"), events.join(
        skewed_buckets, is_skewed, "left_semi"
    )


def _with_lags_by_time_slice(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    depth: int,
) -> DataFrame:
    """Compute lags per key and time slice, then recompute those that cross slice boundaries.

    Only the first and last `depth` events of each slice are shuffled to a single task per key.
    """
    time_column = order[0]
    key_window = window_by_keys(*keys)
    slice_window = window_by_keys(*keys, "slice").orderBy(*order)
    is_head, is_tail = (
        offset_fn(time_column, depth).over(slice_window).isNull()
        for offset_fn in (lag, lead)
    )
    slices = events.distinct().withColumn(
        "slice", time_bucket_index(time_column, TIME_SLICE)
    )
    slices = slices.withColumns(
        {
            **_build_lag_columns(carry, depth, slice_window),
            "opens": is_head,
            "closes": is_tail,
        }
    )
    boundary_rows = slices.filter("opens OR closes")
    recomputed = boundary_rows.withColumns(
        _build_lag_columns(carry, depth, key_window.orderBy(*order))
    ).filter("opens")
    return (
        slices.filter("NOT opens")
        .unionByName(recomputed)
        .drop("slice", "opens", "closes")
    )


def _build_lag_columns(
    carry: Sequence[str], depth: int, window: WindowSpec
) -> dict[str, Column]:
    offsets = range(1, depth + 1)
    return {f"previous_{n}": lag(struct(*carry), n).over(window) for n in offsets}
