"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled and spaced evenly over the unit interval. Sorting all rows by
that fractional rank interleaves the sources in proportion to their sizes, so any contiguous range,
including every shard and every part of one, has the same source mixture as the full corpus.

Both rankings are bucketed, so neither a source nor a shard has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from editpulse.operators.ranking import with_position
from editpulse.session import get_shuffle_partitions
from editpulse.sources.workspace import Workspace

# Use several buckets per shuffle partition to balance task sizes.
_BUCKETS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` in it. Shard sizes differ by at most one.

    The result depends on ids, sources and `seed`, not on input order, and text is not read. Null
    sources form their own group. Rows with the same source and a duplicate or null id get
    consecutive ranks within that source. With fewer rows than shards, some shards are empty. All
    other columns are passed through; an existing `shard` or `slot` is replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    shuffled = docs.drop("shard", "slot").select(
        struct(source_column).alias("source"),
        _hash_to_unit_interval(seed, id_column).alias("draw"),
        col(id_column).alias("id"),
        struct("*").alias("row"),
    )
    shuffled = shuffled.withColumn("bucket", floor(col("draw") * num_buckets))
    ranked = with_position(shuffled, ["source"], "bucket", ["draw", "id"])

    # Use a per-source offset so that single-row sources do not all land at the midpoint.
    fraction = (col("position") + _hash_to_unit_interval(seed, "source")) / col(
        "group_rows"
    )
    fractional_ranks = ranked.select(
        fraction.alias("fraction"),
        floor(fraction * num_buckets).alias("bucket"),
        "source",
        "row",
    )
    fractional_ranks = Workspace(spark, "sharding").save(fractional_ranks)
    interleaved = with_position(fractional_ranks, [], "bucket", ["fraction", "source"])

    shard = expr(f"position * {num_shards} DIV group_rows").cast("int")
    first_position = expr(f"(shard * group_rows + {num_shards - 1}) DIV {num_shards}")
    slot = (col("position") - first_position).alias("slot")
    return interleaved.withColumn("shard", shard).select("row.*", "shard", slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with files sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(seed: int, column: str) -> Column:
    """Hash the seed and the column value to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), column), 11) / float(1 << 53)
