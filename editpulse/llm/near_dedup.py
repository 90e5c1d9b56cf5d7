"""Cluster near-duplicate texts using DartMinHash signatures and an LSH band join.

Each text is represented as a set of lowercased word shingles, weighted by frequency. Two texts are
connected by an edge if their signatures share a band and their exact weighted Jaccard similarity
meets the threshold. Clusters are the connected components of that graph.

Bucket sizes are not capped, and candidate pairs are never materialized as a list:

1. Texts with identical shingles are deduplicated into a single node.
2. Each bucket is split into blocks, and texts are compared within each block. This fully resolves
   small buckets. It also connects large groups of near duplicates, because each band splits them
   differently.
3. In multi-block buckets that still contain several clusters, texts with too many unique shingles
   to match any other text are pruned. This clears buckets caused by common boilerplate.
4. The remaining texts are compared across blocks, skipping pairs in the bucket's largest cluster.
"""

import hashlib
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from editpulse.llm import arrays, dart_minhash, tiles
from editpulse.llm.documents import select_id_and_text, row_key, select_rows_by_keys
from editpulse.llm.tasks import map_groups, map_texts
from editpulse.operators.components import (
    find_connected_components,
    with_component_roots,
)
from editpulse.operators.hot_keys import salted_lookup_join, with_group_aggregates
from editpulse.sources.workspace import Workspace

# Shared shingles are counted by multiplying indicator matrices in chunks of this many columns.
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair at the threshold shares a band with probability above 0.9999. A block
    holds about `block_texts` texts, or fewer if their total shingle count exceeds `block_shingles`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    block_texts: int = 256
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.threshold > 1 or min(astuple(self)) <= 0:
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")


def mark_near_duplicates(
    docs: DataFrame,
    resemblance: NearDedupConfig = NearDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, `class_id` (the minimum ID in its cluster), `class_size` and `kept`.

    A text shorter than one shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. `class_id` is null only if every ID in the cluster is null. Duplicate
    rows count towards `class_size` and get identical results. Other columns are ignored, and empty
    input returns no rows.
    """
    workspace = Workspace(docs.sparkSession, "near-dedup")
    marked = _mark_duplicates(
        select_id_and_text(docs, id_column, text_column), resemblance, workspace
    )
    doc_id = col("id").alias(id_column)
    return workspace.finish(marked.select(doc_id, "class_id", "class_size", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: NearDedupConfig = NearDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row from each cluster found by `mark_near_duplicates`."""
    workspace = Workspace(docs.sparkSession, "near-dedup")
    marked = _mark_duplicates(
        select_id_and_text(docs, id_column, text_column), resemblance, workspace
    )
    canonical_keys = workspace.finish(marked.filter("kept").select("row_key"))
    return select_rows_by_keys(docs, canonical_keys, id_column, text_column)


def _mark_duplicates(
    texts: DataFrame, resemblance: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    keyed = texts.select(row_key(), "text")
    sketch_batch = partial(_compute_sketches, resemblance=resemblance)
    sketches = map_texts(
        keyed, sketch_batch, "content binary, size int, bands array<long>"
    )
    sketches = workspace.save(sketches.withColumn("row", monotonically_increasing_id()))
    nodes = sketches.groupBy("content").agg(
        F.min(struct("row", "row_key", "size", "bands"))
    )
    nodes = nodes.toDF("content", "first").select("content", "first.*")
    nodes = workspace.save(nodes.withColumnRenamed("row", "node"))

    roots = _link_nodes(nodes, keyed, resemblance, workspace)
    clusters = with_component_roots(nodes, roots).select("content", "root")
    rows = salted_lookup_join(
        sketches.select("row", "row_key", "content"), clusters, ["content"], ["row"]
    )
    canonical_key = F.min(struct(col("row_key.id").isNull(), "row_key"))["row_key"]
    aggregates = canonical_key.alias("first"), count("*").alias("class_size")
    return with_group_aggregates(
        workspace.save(rows), ["root"], ["row"], *aggregates
    ).select(
        "row_key",
        "row_key.id",
        col("first.id").alias("class_id"),
        "class_size",
        (col("row_key") == col("first")).alias("kept"),
    )


def _link_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    resemblance: NearDedupConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the component `root` of each `node` connected to a node with a smaller ID."""
    candidates = workspace.save(_find_candidates(nodes, texts, resemblance))

    def find_edges(tiled: DataFrame) -> DataFrame:
        compare = partial(_compare_tile, threshold=resemblance.threshold)
        projected = tiled.select(*tiles.TILE_KEYS, "block", "node", "shingles")
        return map_groups(projected, tiles.TILE_KEYS, compare, "node long, root long")

    members = candidates.select("node", "weight", "shingles", inline("buckets"))
    block_columns = dict.fromkeys(
        ["block", "low_block", "high_block"], tiles.assign_block(col("blocks"))
    )
    roots = find_connected_components(
        find_edges(members.withColumns(block_columns)), workspace
    )

    multi_block_nodes = candidates.filter(array_max("buckets.blocks") > 1).select(
        "node", "shingles"
    )
    isolated_nodes = _find_isolated_nodes(multi_block_nodes, resemblance.threshold)
    remaining = (
        members.filter("blocks > 1")
        .drop("shingles")
        .join(isolated_nodes, "node", "left_anti")
    )
    unresolved = workspace.save(
        with_component_roots(remaining, roots).withColumnRenamed("root", "group")
    )
    planned = tiles.plan_blocks(unresolved, resemblance.block_shingles).join(
        multi_block_nodes, "node"
    )
    return find_connected_components(
        find_edges(tiles.replicate_to_tiles(planned)).unionByName(roots), workspace
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, resemblance: NearDedupConfig
) -> DataFrame:
    """Return nodes that share a band with another node, with their `buckets` and `shingles`."""
    members = _get_bucket_members(nodes, resemblance).groupBy("node", "weight")
    node_buckets = members.agg(collect_set(struct("bucket", "blocks")).alias("buckets"))
    candidates = node_buckets.join(nodes.select("node", "row_key"), "node")
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), "row_key"
    ).dropDuplicates(["row_key"])
    build_shingles = partial(_build_shingle_sets, width=resemblance.shingle_words)
    return map_texts(
        candidate_texts.drop("row_key"), build_shingles, "shingles array<long>"
    )


def _get_bucket_members(nodes: DataFrame, resemblance: NearDedupConfig) -> DataFrame:
    """Return the members of buckets with at least two nodes, with each bucket's number of `blocks`.

    The bucket ID is a hash of its members, so texts that share many bands are compared only once.
    """
    min_weight = max(resemblance.block_shingles // resemblance.block_texts, 1)
    weight = least(greatest("size", lit(min_weight)), lit(resemblance.block_shingles))
    postings = nodes.select(
        "node", weight.alias("weight"), explode("bands").alias("band")
    )
    return with_group_aggregates(
        postings,
        ["band"],
        ["node"],
        count("*").alias("members"),
        bit_xor(xxhash64("node")).alias("bucket"),
        ceil(F.sum("weight") / resemblance.block_shingles).alias("blocks"),
        having=col("members") > 1,
    )


def _find_isolated_nodes(texts: DataFrame, threshold: float) -> DataFrame:
    """Return nodes that cannot meet the similarity threshold with any other node in `texts`.

    The fraction of a text's shingles found in any other text is an upper bound on its similarity.
    """
    size = F.size("shingles").alias("size")
    postings = texts.select("node", size, "shingles").withColumn(
        "shingle", explode("shingles")
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1").groupBy("node", "size").count()
    )
    return unique_counts.filter(
        (col("size") - col("count")) / col("size") < threshold
    ).select("node")


def _sorted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingles sorted per text, counts per text, and each distinct shingle's start index."""
    shingles, counts = arrays.hash_shingles(
        *arrays.hash_words(pc.utf8_lower(texts)), width
    )
    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = shingles != np.roll(shingles, 1)
    is_run_start[offsets[:-1]] = True
    return shingles, counts, np.flatnonzero(is_run_start)


def _compute_sketches(texts: pa.Array, resemblance: NearDedupConfig) -> list:
    shingles, counts, run_starts = _sorted_shingles(texts, resemblance.shingle_words)
    signatures = dart_minhash.compute_signatures(
        owners=arrays.get_parent_indices(counts)[run_starts],
        elements=shingles[run_starts],
        weights=np.diff(run_starts, append=len(shingles)).astype(float),
        sets=len(texts),
        coordinates=resemblance.bands * resemblance.band_rows,
    )
    band_keys = dart_minhash.compute_band_keys(signatures, resemblance.bands)
    content_hashes = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(arrays.counts_to_offsets(counts).tolist())
    ]
    return [
        content_hashes,
        counts,
        arrays.to_list_array(band_keys.ravel(), np.full(len(texts), resemblance.bands)),
    ]


def _build_shingle_sets(texts: pa.Array, width: int) -> list[pa.Array]:
    """Hash each shingle with its occurrence index, reducing weighted Jaccard to set Jaccard."""
    shingles, counts, run_starts = _sorted_shingles(texts, width)
    _, occurrence = arrays.get_explode_indices(
        np.diff(run_starts, append=len(shingles))
    )
    return [
        arrays.to_list_array(
            arrays.hash_combine(shingles, occurrence).view(np.int64), counts
        )
    ]


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    tile = tile.sort_by("node")
    left, right, is_pair = tiles.split_tile(tile)
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    shared_counts = _count_shared_shingles(
        tile["shingles"].flatten(), sizes, left, right
    )
    similarity = shared_counts / (sizes[left, None] + sizes[right] - shared_counts)
    left_idx, right_idx = np.nonzero(is_pair & (similarity >= threshold))
    nodes = tile["node"].to_numpy()
    roots = nodes[tiles.find_local_roots(len(nodes), left[left_idx], right[right_idx])]
    return [nodes[nodes != roots], roots[nodes != roots]]


def _count_shared_shingles(
    shingles: pa.Array, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise shingle intersection sizes between texts in `left` and `right`."""
    codes = shingles.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = arrays.get_parent_indices(sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    chunk_idx, chunk_columns = np.divmod(columns, _MATRIX_COLUMNS)
    chunk_order = np.argsort(chunk_idx, kind="stable")
    shared_counts = np.zeros((len(left), len(right)))
    for entries in np.split(chunk_order, np.cumsum(np.bincount(chunk_idx))[:-1]):
        indicator = np.zeros((len(sizes), _MATRIX_COLUMNS), np.float32)
        indicator[rows[entries], chunk_columns[entries]] = 1
        shared_counts += indicator[left] @ indicator[right].T
    return shared_counts
