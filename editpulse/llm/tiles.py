"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

Each bucket is hash-partitioned into blocks, and a tile is a pair of blocks. A task compares a tile
as a matrix and emits only a spanning forest of its edges rather than every matching pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from editpulse.operators.hot_keys import salted_lookup_join

TILE_KEYS = ["bucket", "low_block", "high_block"]


def assign_block(num_blocks: Column) -> Column:
    """Hash a member to one of `num_blocks` blocks, independently for each bucket."""
    return pmod(xxhash64("bucket", "node"), num_blocks)


def plan_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each `node` in a `bucket` a `block` and a count of blocks to compare (`partners`).

    `members` also has a `weight` and a `group`, within which no comparison is needed. If a bucket's
    heaviest group exceeds `block_weight`, it gets dedicated blocks that are never compared with one
    another, making the cost linear in that group's size. Single-group buckets are dropped.
    """
    groups = members.groupBy("bucket", "group").agg(F.sum("weight").alias("weight"))
    buckets = groups.groupBy("bucket").agg(
        F.max(struct("weight", "group")).alias("main"),
        F.sum("weight").alias("total"),
        count("*").alias("groups"),
    )
    isolated_weight = when(
        col("main.weight") > block_weight, col("main.weight")
    ).otherwise(0)
    layouts = buckets.filter("groups > 1").select(
        "bucket",
        when(isolated_weight > 0, col("main.group")).alias("group_apart"),
        ceil(isolated_weight / block_weight).alias("blocks_apart"),
        ceil((col("total") - isolated_weight) / block_weight).alias("mixed_blocks"),
    )
    is_isolated = col("group") == col("group_apart")
    mixed_blocks = col("mixed_blocks")
    block = when(
        is_isolated, mixed_blocks + assign_block(col("blocks_apart"))
    ).otherwise(assign_block(mixed_blocks))
    num_partners = when(is_isolated, mixed_blocks).otherwise(
        mixed_blocks + col("blocks_apart")
    )
    joined = salted_lookup_join(members, layouts, ["bucket"], ["node"], "inner")
    return joined.select(
        "bucket", "node", block.alias("block"), num_partners.alias("partners")
    )


def replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block."""
    paired = assignments.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tile = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return paired.withColumns(tile).drop("partner", "partners")


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair once."""
    block = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    return left, right, (left[:, None] < right) | (low != high)


def find_local_roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given edges `src` to `dst`."""
    roots = np.arange(num_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
