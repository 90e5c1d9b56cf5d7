"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest pivots, in order, and is posted to the inverted lists of the
first few. Vectors that meet in a list are candidates if their descriptions share enough pivots, and
are linked if their cosine, in double precision, reaches the threshold (Tellez et al., "Succinct
Nearest Neighbor Search", 2011). The number of pivots grows with the square root of the input, so
both describing and comparing cost about n^1.5.

The lists hold four bits of each component and that code's distance from the vector. This bounds
every cosine from above, so a whole vector travels only to the lists in which it may have a link.

No list is capped: a long one is compared in tiles. Large groups of copies still cost linear time.
Equal vectors are folded into one node. Vectors within half the threshold's angle of their nearest
pivot form its *core*; by the triangle inequality they are all linked, so they are only counted.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from editpulse.llm import tiles
from editpulse.llm.arrays import to_list_array, get_explode_indices
from editpulse.llm.tasks import map_batches, map_groups
from editpulse.operators.components import (
    find_connected_components,
    with_component_roots,
)
from editpulse.operators.hot_keys import salted_lookup_join, with_group_aggregates
from editpulse.sources.workspace import Workspace

# A matrix of similarities between vectors and pivots has at most this many cells at a time.
_MATRIX_CELLS = 1 << 22

# Keeps rounding from tipping a bound that rests on the triangle inequality.
_ROUNDING_MARGIN = 1e-9

# A coded component is an integer of at most this magnitude, which fits four bits.
_QUANTISATION_RANGE = 7


@dataclass(frozen=True)
class PivotIndex:
    """The shape of the index.

    A description has `described` pivots, of which the first `posted` list the vector. Candidates
    share at least `min_shared`. Pivots come from a sample of `pivots_per_root` times the square
    root of the number of vectors, and never more than `max_pivots`, which bounds the broadcast.
    """

    described: int = 16
    posted: int = 4
    min_shared: int = 4
    pivots_per_root: int = 8
    max_pivots: int = 65_536
    block_vectors: int = 512

    def __post_init__(self) -> None:
        if not (
            1 <= self.posted <= self.described
            and 1 <= self.min_shared <= self.described
        ):
            raise ValueError("posted and min_shared must be between 1 and described")


def mark_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: PivotIndex = PivotIndex(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each row's id, `n_links`, `component_id` (the least id that it reaches) and `kept`.

    `n_links` counts the other rows linked directly, repeats of the row included. Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with nothing, and vectors of
    different lengths do not link with each other. A null id names a component only if it has no
    other. Other columns are ignored, and an empty table gives no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    workspace = Workspace(embeddings.sparkSession, "embedding-dedup")
    rows = embeddings.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    usable = rows.filter(_is_valid_vector(col("vector")))
    described = _add_index_columns(
        usable, _choose_pivots(usable, threshold, index), threshold, index
    )
    described = workspace.save(
        described.withColumn("row", monotonically_increasing_id())
    )

    vectors = described.withColumnRenamed("row", "node")
    nodes = _deduplicate_vectors(vectors, index, workspace)
    linked = _link_nodes(nodes, vectors, threshold, index, workspace)

    members = salted_lookup_join(
        described.select("id", "row", "content"), linked, ["content"], ["row"]
    )
    least_id = F.min("id").alias("component_id")
    found = with_group_aggregates(workspace.save(members), ["root"], ["row"], least_id)
    alone = rows.filter(~_is_valid_vector(col("vector"))).select("id", lit(0), "id")
    marked = found.select("id", "n_links", "component_id").union(alone)
    kept = col("id").eqNullSafe(col("component_id"))
    return workspace.finish(
        marked.withColumn("kept", kept).withColumnRenamed("id", id_column)
    )


def _is_valid_vector(vector: Column) -> Column:
    """NaN sorts above every number, so it fails the test for infinity too."""
    largest = greatest(array_max(vector), -array_min(vector))
    is_complete = ~exists(vector, lambda component: component.isNull())
    return coalesce(is_complete & (largest > 0) & (largest < math.inf), lit(False))


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Unit vectors from a bounded sample, at least twice the threshold's angle apart.

    Without that distance a group of near copies would supply many pivots, in an order that differs
    from one copy to the next.
    """
    total = vectors.count()
    wanted = min(math.ceil(index.pivots_per_root * math.sqrt(total)), index.max_pivots)
    draw = pmod(xxhash64("id", "vector"), lit(1 << 62))
    drawn = vectors.filter(draw <= 2 * wanted / max(total, 1) * (1 << 62))
    sample = drawn.orderBy(draw).limit(wanted).select("vector").toArrow()
    if not sample.num_rows:
        return np.ones((1, 1))
    pivots = _normalise_vectors(sample["vector"].combine_chunks())
    is_apart = [
        np.tril(
            pivots[rows] @ pivots[: rows.stop].T > 2 * threshold**2 - 1, rows.start - 1
        ).sum(axis=1)
        == 0
        for rows in _steps(len(pivots), len(pivots))
    ]
    return pivots[np.concatenate(is_apart)]


def _add_index_columns(
    vectors: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add a `content` digest, the nearest `pivots` in order, `in_core`, `code` and `slack`."""
    shared_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    depth = min(index.described, len(pivots))
    core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def describe(batch: pa.RecordBatch) -> Iterator[list]:
        for rows in _steps(len(batch), len(shared_pivots.value)):
            step = batch[rows]
            units = _normalise_vectors(step["vector"])
            common = min(units.shape[1], shared_pivots.value.shape[1])
            cosines = units[:, :common] @ shared_pivots.value[:, :common].T
            nearest = np.argpartition(cosines, -depth, axis=1)[:, -depth:]
            closeness = np.take_along_axis(cosines, nearest, axis=1)
            ordered = np.take_along_axis(
                nearest, np.argsort(-closeness, axis=1), axis=1
            )
            contents = [
                hashlib.sha256(x.values.to_numpy()).digest()[:16]
                for x in step["vector"]
            ]
            permutations = to_list_array(
                ordered.ravel().astype(np.int32), np.full(len(step), depth)
            )
            in_core = closeness.max(axis=1) >= core_cosine
            coded = _encode(units, step["vector"].value_lengths().to_numpy())
            yield [*step.columns, contents, permutations, in_core, *coded]

    added = (
        "content binary, pivots array<int>, in_core boolean, code binary, slack double"
    )
    return map_batches(
        vectors, describe, StructType([*vectors.schema, *StructType.fromDDL(added)])
    )


def _encode(units: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Each unit vector at two components to a byte, and its distance from what that decodes to."""
    steps = np.rint(
        units / np.abs(units).max(axis=1, keepdims=True) * _QUANTISATION_RANGE
    )
    nibbles = (
        np.pad(steps, [(0, 0), (0, units.shape[1] % 2)]) + _QUANTISATION_RANGE
    ).astype(np.uint8)
    codes = nibbles[:, ::2] << 4 | nibbles[:, 1::2]
    slack = np.linalg.norm(_dequantise(codes)[:, : units.shape[1]] - units, axis=1)
    sizes = (lengths + 1) // 2
    return [
        code[:size].tobytes() for code, size in zip(codes, sizes, strict=True)
    ], slack


def _dequantise(codes: np.ndarray) -> np.ndarray:
    steps = np.dstack([codes >> 4, codes & 15]).reshape(len(codes), -1) - float(
        _QUANTISATION_RANGE
    )
    return steps / np.linalg.norm(steps, axis=1, keepdims=True)


def _deduplicate_vectors(
    vectors: DataFrame, index: PivotIndex, workspace: Workspace
) -> DataFrame:
    """One `node` per distinct vector, with its `copies`, its `group` and the `lists` it is in."""
    lists = F.slice("pivots", 1, index.posted).alias("lists")
    first = F.min(struct("node", F.size("vector").alias("length"), lists, "in_core"))
    nodes = vectors.groupBy("content").agg(
        first.alias("first"), count("*").alias("copies")
    )
    nodes = workspace.save(nodes.select("content", "copies", "first.*"))
    # A node outside every core is a group by itself. Cores take the negative numbers.
    core = when(col("in_core"), -1 - col("lists")[0]).otherwise(col("node"))
    totals = F.min("node").alias("group"), F.sum("copies").alias("group_rows")
    cored = nodes.withColumn("core", core)
    return workspace.save(
        with_group_aggregates(cored, ["core", "length"], ["node"], *totals)
    )


def _link_nodes(
    nodes: DataFrame,
    vectors: DataFrame,
    threshold: float,
    index: PivotIndex,
    workspace: Workspace,
) -> DataFrame:
    """Each distinct vector's `content`, the `n_links` of its rows and its component's `root`."""
    postings = nodes.withColumn("pivot", explode("lists")).select(
        struct("pivot", "length").alias("bucket"),
        "node",
        "group",
        lit(1).alias("weight"),
    )
    entries = vectors.select("node", "pivots", "code", "slack").join(
        nodes.select("node", "group", "copies"), "node"
    )
    planned = tiles.plan_blocks(postings, index.block_vectors)
    tiled = tiles.replicate_to_tiles(planned.join(entries, "node"))
    screen = partial(_prefilter_tile, threshold=threshold, index=index)
    screened = map_groups(
        tiled, tiles.TILE_KEYS, screen, tiled.drop("code", "slack").schema
    )

    fetched = screened.join(vectors.select("node", "vector"), "node")
    compare = partial(_compare_tile, threshold=threshold, index=index)
    columns = "node long, root long, links long"
    found = workspace.save(map_groups(fetched, tiles.TILE_KEYS, compare, columns))

    links = found.select("node", "root").union(nodes.select("node", "group"))
    counted = nodes.join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (col("group_rows") - 1 + zeroifnull("links")).alias("n_links")
    return with_component_roots(
        counted, find_connected_components(links, workspace)
    ).select("content", n_links, "root")


def _find_candidate_pairs(
    tile: pa.RecordBatch, index: PivotIndex
) -> tuple[np.ndarray, ...]:
    """The rows of a tile's two sides, and a matrix of the pairs that share enough pivots."""
    left, right, is_pair = tiles.split_tile(tile)
    pivots = tile["pivots"].flatten().to_numpy().reshape(len(tile), -1)
    posted = pivots[:, : index.posted]
    groups = tile["group"].to_numpy()
    # A pair that meets in several lists belongs to the one with the least number.
    earlier = np.where(posted < tile["bucket"][0]["pivot"].as_py(), posted, -1)
    is_candidate = (
        is_pair
        & (groups[left, None] != groups[right])
        & (_count_shared_pivots(earlier, left, right) == 0)
        & (
            _count_shared_pivots(pivots, left, right)
            >= min(index.min_shared, pivots.shape[1])
        )
    )

    in_left = is_candidate.any(axis=1)
    in_right = is_candidate.any(axis=0)
    return left[in_left], right[in_right], is_candidate[in_left][:, in_right]


def _prefilter_tile(
    tile: pa.RecordBatch, threshold: float, index: PivotIndex
) -> list[pa.Array]:
    """The rows of a tile that have a candidate which their codes cannot rule out."""
    left, right, is_candidate = _find_candidate_pairs(tile, index)
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8)
    units = _dequantise(codes.reshape(len(tile), -1))
    slack = tile["slack"].to_numpy()
    reach = math.sqrt(2 - 2 * threshold) + slack[left, None] + slack[right]
    least_cosine = 1 - reach**2 / 2 - _ROUNDING_MARGIN
    may_link = is_candidate & (units[left] @ units[right].T >= least_cosine)
    wanted = np.union1d(left[may_link.any(axis=1)], right[may_link.any(axis=0)])
    return tile.drop_columns(["code", "slack"]).take(wanted).columns


def _compare_tile(
    tile: pa.RecordBatch, threshold: float, index: PivotIndex
) -> list[np.ndarray]:
    """The linked nodes of a tile, each with a root and the number of rows that it links with."""
    left, right, is_candidate = _find_candidate_pairs(tile, index)
    units = _normalise_vectors(tile["vector"])
    is_link = is_candidate & (units[left] @ units[right].T >= threshold)

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    links[left] += is_link @ copies[right]
    links[right] += copies[left] @ is_link
    one, other = np.nonzero(is_link)
    roots = nodes[tiles.find_local_roots(len(tile), left[one], right[other])]
    return [nodes[links > 0], roots[links > 0], links[links > 0]]


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """How many pivots each row in `left` shares with each in `right`. Negative ones are blanks."""
    distinct, columns = np.unique(pivots, return_inverse=True)
    has = np.zeros((len(pivots), len(distinct)), np.float32)
    np.put_along_axis(has, columns.reshape(pivots.shape), pivots >= 0, axis=1)
    has = has[:, has.sum(axis=0) > 1]
    return has[left] @ has[right].T


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """The vectors at length one, in double precision, padded with zeros to the longest."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), lengths.max()))
    rows[get_explode_indices(lengths)] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing or vanishing.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _steps(rows: int, columns: int) -> Iterator[slice]:
    size = max(_MATRIX_CELLS // columns, 1)
    return (slice(start, start + size) for start in range(0, rows, size))
