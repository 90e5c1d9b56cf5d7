"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces are placed in descending order of length. Each is assigned to the best-fitting open
sequence with enough capacity in all three dimensions, or to a new sequence if none fits (Panigrahy
et al., "Heuristics for Vector Bin Packing", 2011).

Pieces are hash-partitioned into pools of a fixed target size, which are packed in parallel. Each
pool is a representative sample of lengths, so the overhead is about one partial sequence per pool.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from editpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    get_explode_indices,
)
from editpulse.llm.bpe import BYTES_PER_STEP, broadcast_vocabulary
from editpulse.llm.documents import select_id_and_text
from editpulse.llm.tasks import map_groups, map_texts
from editpulse.sources.workspace import Workspace

TOKEN_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacity limits and the heuristic used to choose a sequence for each piece.

    `attention` defaults to the cost of a single piece that fills the sequence. `weights` apply to
    tokens, documents and attention, each normalized by its capacity. `residual_norm` minimizes the
    weighted squared residual capacity, which produces the fewest sequences. `dot_product` maximizes
    the cosine similarity between the residual capacity and the piece's demand vector.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    choose_by: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.capacity) < 1 or min(self.weights) < 0 or not any(self.weights):
            raise ValueError(
                "capacities and some weight must be positive, and no weight negative"
            )
        if self.choose_by not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown way to choose a sequence: {self.choose_by}")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The token, document and attention capacity of an empty sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))


def tokenize_and_split(
    docs: DataFrame,
    vocabulary_file: str,
    rules: PackingRules = PackingRules(),
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only texts too long for a single sequence.

    Returns the ID, `piece` (zero-based), `start`, `length` and `tokens` (token IDs as little-endian
    unsigned 32-bit integers). A null or empty text produces one piece containing only `end_id`.
    Duplicate rows and null IDs are processed normally, and other columns are ignored.
    """
    get_vocabulary = broadcast_vocabulary(
        docs.sparkSession, vocabulary_file, compiled=True
    )
    max_length = rules.longest_piece

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = get_vocabulary().encode(texts)
        sizes = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy().astype(TOKEN_TYPE), np.cumsum(sizes), end_id
        )
        counts = sizes // max_length + 1
        text_idx, piece_idx = get_explode_indices(counts)
        lengths = np.minimum(sizes[text_idx] + 1 - piece_idx * max_length, max_length)
        return [
            to_list_array(
                to_binary_array(
                    token_ids, counts_to_offsets(lengths) * TOKEN_TYPE.itemsize
                ),
                counts,
            )
        ]

    texts = select_id_and_text(docs, id_column, text_column)
    tokenized = map_texts(texts, tokenize_batch, "pieces array<binary>", BYTES_PER_STEP)
    return tokenized.select("id", posexplode("pieces").alias("piece", "tokens")).select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (octet_length("tokens") / TOKEN_TYPE.itemsize).cast("long").alias("length"),
        "tokens",
    )


def pack(
    pieces: DataFrame,
    rules: PackingRules = PackingRules(),
    *,
    pool_pieces: int = 8192,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` within it to rows with an ID, `piece` and `length`.

    Each row, including duplicates, is placed exactly once, with no gaps between pieces. Length ties
    are broken by a hash of ID and piece, so the result is independent of input order. Other columns
    are passed through, so drop `tokens` first if only the assignments are needed. Rows whose length
    is null or out of range, which `tokenize_and_split` never produces, get null assignments. Empty
    input returns no rows.
    """
    workspace = Workspace(pieces.sparkSession, "packing")
    rows = workspace.save(
        pieces.drop("sequence_id", "offset").select(
            "length",
            xxhash64(id_column, "piece").alias("draw"),
            struct("*").alias("row"),
        )
    )
    n_pools = max(1, math.ceil(rows.count() / pool_pieces))

    def pack_pool(pool: pa.RecordBatch) -> list:
        pool = pool.sort_by([("length", "descending"), ("draw", "ascending")])
        sequence_ids, offsets = pack_best_fit(pool["length"].to_numpy(), rules)
        return [pool["row"], sequence_ids * n_pools + pool["pool"].to_numpy(), offsets]

    has_valid_length = isnotnull("length") & col("length").between(
        1, rules.longest_piece
    )
    pooled = rows.filter(has_valid_length).withColumn(
        "pool", pmod("draw", lit(n_pools))
    )
    schema = StructType([rows.schema["row"]]).add("sequence_id", LongType())
    packed = map_groups(pooled, ["pool"], pack_pool, schema.add("offset", LongType()))
    result = packed.unionByName(
        rows.filter(~has_valid_length).select("row"), allowMissingColumns=True
    )
    return result.select("row.*", "sequence_id", "offset")


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return their sequence IDs and offsets."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= rules.longest_piece:
        raise ValueError(f"a piece must have 1 to {rules.longest_piece} tokens")
    capacity = np.array(rules.capacity)
    scale = np.sqrt(rules.weights) / capacity
    residual = np.empty((len(lengths), len(capacity)), np.int64, order="F")
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residual[:n_sequences, 0] >= length)
        candidates = candidates[(residual[candidates] >= demand).all(axis=1)]
        if len(candidates):
            sequence_id = candidates[
                _compute_fit_cost(
                    residual[candidates] * scale, demand * scale, rules
                ).argmin()
            ]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
            residual[sequence_id] = capacity
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            rules.tokens - residual[sequence_id, 0],
        )
        residual[sequence_id] -= demand
    return sequence_ids, offsets


def _compute_fit_cost(
    residual: np.ndarray, demand: np.ndarray, rules: PackingRules
) -> np.ndarray:
    if rules.choose_by == "dot_product":
        return -(residual @ demand) / np.linalg.norm(residual, axis=1)
    return np.square(residual - demand).sum(axis=1)


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Return one row per `sequence_id` with its `tokens` and ordered piece `ids` and `lengths`.

    The size of each collected group is bounded by the sequence capacity.
    """
    piece = struct("offset", col(id_column).alias("id"), "length", "tokens")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "tokens"
        ),
        col("parts.id").alias("ids"),
        col("parts.length").alias("lengths"),
    )
