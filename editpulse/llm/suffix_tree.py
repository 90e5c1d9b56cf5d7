"""A probabilistic suffix tree over integer symbols (Ron, Singer and Tishby, 1996).

A context is a frequent n-gram, and its parent is the same n-gram without its first symbol. A
context is retained only if a divergence test shows that its next-symbol distribution differs from
its parent's. Each symbol is then scored by the longest retained context that precedes it.

The tree is stored as one table per level, and the tables grow with the corpus. An *event* is a
context plus a next symbol, and the contexts of one level are the events of the previous level. Both
are n-grams. Symbol 0 marks the start and end of every sequence.

A retained context adjusts its parent's log probability by a backoff term for all symbols, plus an
extra term for each of its events. These *weights* are additive along the path from the root to the
longest retained context, so a sequence's gain over the root is the sum of its n-gram weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log10,
    substring,
    when,
)

from editpulse.llm import arrays, grams
from editpulse.llm.lookups import Sieve, split_head_and_tail
from editpulse.llm.tasks import Columns, map_batches, map_groups
from editpulse.sources.workspace import Workspace

END_SYMBOL = 0

# Keeps the logarithm finite when a context's stored symbols take all the probability mass.
_EPSILON = 1e-15

_HEAD_SCORES_SCHEMA = "origin long, length long, bucket long, grams binary, row long, weight double, uses binary"
_STORED_WEIGHTS_SCHEMA = "length long, bucket long, grams binary, weight double"
_LOOKUP_RESULTS_SCHEMA = "origin long, length long, bucket long, weights binary"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the tree.

    Words, events and contexts need at least `min_count` occurrences, regardless of corpus size.
    `pseudo_count` smooths the root. An event's probability is its relative frequency in its context
    after adding `smoothing` pseudo-observations from the parent distribution. Other symbols share
    the remaining mass in proportion to their parent probabilities. A context is retained if its
    count times its Kullback-Leibler divergence from the parent exceeds `strictness` times the
    Bayesian information criterion (BIC) penalty for its events.

    Up to `head_size` words and `head_size` weights are broadcast. The rest are joined, so this
    setting does not affect the scores.
    """

    depth: int = 3
    min_count: int = 8
    pseudo_count: float = 0.1
    smoothing: float = 10.0
    strictness: float = 1.0
    head_size: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.pseudo_count, self.smoothing) <= 0:
            raise ValueError("pseudo_count and smoothing must be positive")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree with log10 weights. `levels[n]` holds the events for contexts of length n."""

    levels: tuple[DataFrame, ...]
    weights: DataFrame
    width: int

    @classmethod
    def grow(
        cls,
        sequences: DataFrame,
        root: DataFrame,
        width: int,
        num_symbols: int,
        settings: TreeSettings,
    ) -> "SuffixTree":
        """Fit a tree to sequences with a total length of `num_symbols`.

        `root` holds the `gram`, `count` and `probability` of each unigram.
        """
        spark = sequences.sparkSession
        workspace = Workspace(spark, "suffix-tree")
        sequences = sequences.select("symbols")
        levels = [workspace.save(root)]
        weights = levels[0].select("gram", "count", lit(0.0).alias("weight")).limit(0)
        for depth in range(1, settings.depth + 1):
            prefilter = Sieve.of(levels[-1].select("gram"), grams.hashes_of)
            if not prefilter.slots.any():
                break
            prefilter_bc = spark.sparkContext.broadcast(prefilter)
            counts = grams.count_grams(
                sequences,
                width,
                num_symbols,
                depth + 1,
                settings.min_count,
                prefilter_bc,
            )
            events = workspace.save(
                _with_parent_probabilities(counts, levels[-1], depth, width)
            )
            contexts = workspace.save(_prune_contexts(events, settings))
            levels.append(workspace.save(_build_level(events, contexts, settings)))
            workspace.discard(events)
            weights = weights.union(contexts.select("context", "sightings", "backoff"))
            weights = weights.union(
                levels[-1].filter("is_retained").select(weights.columns)
            )
        merged = weights.groupBy("gram", "count").agg(F.sum("weight").alias("weight"))
        return cls(tuple(levels), workspace.save(merged), width)

    def gains(
        self,
        sequences: DataFrame,
        num_symbols: int,
        head_size: int,
        workspace: Workspace,
    ) -> DataFrame:
        """For each `row`, compute the log probability `gain` of its `symbols` over the root.

        Each chunk of rows, identified by its first row (`origin`), requests each distinct n-gram
        outside the broadcast head only once. Lookup requests and results are batched per bucket.
        The bucket count scales with the number of weights and the total length, `num_symbols`.
        """
        spark = sequences.sparkSession
        width = self.width
        max_length = len(self.levels)
        head, tail = split_head_and_tail(self.weights, head_size)
        entries = head["gram"].combine_chunks(), head["weight"].to_numpy()
        indexes = [
            grams.GramIndex.of(*entries, n * width) for n in range(1, max_length + 1)
        ]
        prefilter = Sieve.of(self.weights.select("gram"), grams.hashes_of)
        lookups_bc = spark.sparkContext.broadcast((prefilter, indexes))
        num_buckets = grams.get_bucket_count(spark, num_symbols + self.weights.count())

        def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for rows, step in grams.steps(batch, width, max_length):
                yield from _score_head_grams(
                    rows["row"], step, num_buckets, *lookups_bc.value
                )

        def bucket_weights(batch: pa.RecordBatch) -> Iterator[Columns]:
            length = (
                pc.binary_length(batch["gram"]).to_numpy().astype(np.int64) // width
            )
            bucket = grams.assign_buckets(grams.hashes_of(batch["gram"]), num_buckets)
            yield length, bucket, batch["gram"], batch["weight"]

        head_scores = workspace.save(
            map_batches(
                sequences.select("row", "symbols"), score_batch, _HEAD_SCORES_SCHEMA
            )
        )
        requests = head_scores.filter(isnull("row")).select(
            "origin", "length", "bucket", "grams"
        )
        tail_weights = map_batches(
            tail.select("gram", "weight"), bucket_weights, _STORED_WEIGHTS_SCHEMA
        )
        lookup_input = requests.unionByName(tail_weights, allowMissingColumns=True)
        lookup_results = map_groups(
            lookup_input,
            ["bucket", "length"],
            lambda bucket: _look_up_tail_weights(bucket, width),
            _LOOKUP_RESULTS_SCHEMA,
        )
        row_scores = head_scores.filter(isnotnull("row")).select(
            "origin", "row", "weight", "uses"
        )
        combined = row_scores.unionByName(lookup_results, allowMissingColumns=True)
        return map_groups(
            combined, ["origin"], _sum_head_and_tail_weights, "row long, gain double"
        )


def _with_parent_probabilities(
    events: DataFrame, previous_level: DataFrame, depth: int, width: int
) -> DataFrame:
    """Add each event's parent probability and the occurrence count of its context."""
    gram = col("gram")
    parents = previous_level.select(
        gram.alias("parent"), col("probability").alias("inherited")
    )
    contexts = previous_level.select(
        gram.alias("context"), col("count").alias("sightings")
    )
    return (
        events.withColumn("parent", substring(gram, width + 1, depth * width))
        .join(parents, "parent")
        .withColumn("context", substring(gram, 1, depth * width))
        .join(contexts, "context")
        .drop("parent")
    )


def _smoothed_probability(smoothing: float) -> Column:
    return (col("count") + smoothing * col("inherited")) / (
        col("sightings") + smoothing
    )


def _prune_contexts(events: DataFrame, settings: TreeSettings) -> DataFrame:
    """Keep contexts that pass the divergence test. `backoff` weights symbols without an event."""

    def remaining_mass(probabilities: Column) -> Column:
        return greatest(1 - F.sum(probabilities), lit(_EPSILON))

    context_count = col("sightings")
    parent_prob = col("inherited")
    observed_prob = col("count") / context_count
    divergence = F.sum(observed_prob * log(observed_prob / parent_prob))
    divergence += remaining_mass(observed_prob) * log(
        remaining_mass(observed_prob) / remaining_mass(parent_prob)
    )
    bic_penalty = count("*") * log(context_count) / 2
    contexts = events.groupBy("context", "sightings").agg(
        (context_count * divergence > settings.strictness * bic_penalty).alias(
            "is_retained"
        ),
        log10(
            remaining_mass(_smoothed_probability(settings.smoothing))
            / remaining_mass(parent_prob)
        ).alias("backoff"),
    )
    return contexts.filter("is_retained").drop("is_retained")


def _build_level(
    events: DataFrame, contexts: DataFrame, settings: TreeSettings
) -> DataFrame:
    is_retained = col("backoff").isNotNull()
    smoothed = _smoothed_probability(settings.smoothing)
    return events.join(contexts.drop("sightings"), "context", "left").select(
        "gram",
        "context",
        "count",
        is_retained.alias("is_retained"),
        when(is_retained, smoothed).otherwise(col("inherited")).alias("probability"),
        (log10(smoothed / col("inherited")) - col("backoff")).alias("weight"),
    )


def _score_head_grams(
    row_ids: pa.Array,
    step: grams.Sequences,
    num_buckets: int,
    prefilter: Sieve,
    head: list[grams.GramIndex],
) -> Iterator[Columns]:
    """Yield batched lookup requests for candidate tail n-grams, then the per-row head scores.

    Each row has the total weight of its head n-grams and `uses`, the indices of its candidate tail
    n-grams in the requests.
    """
    origin = row_ids[0].as_py()
    gains = np.zeros(step.offsets[-1])
    positions = np.empty(0, np.int64)
    tail_refs = []
    num_requested = 0
    for length, index in enumerate(head, start=1):
        if 1 < length == len(head):
            # The longest n-grams are weighted only as events, so their contexts are weighted too.
            positions = positions.compress(step.has_room(length)[positions])
            positions = positions.compress(
                prefilter.passes(step.hashes(positions, length))
            )
        else:
            # A unigram is weighted only as a context, so skip the last symbol of each sequence.
            positions = np.flatnonzero(
                step.passing(prefilter, length) & step.has_room(2)
            )
        in_head = np.zeros(len(positions), bool)
        for chunk in grams.stretches(len(positions)):
            indices = index.places(step.keys(positions[chunk], length))
            in_head[chunk] = found = indices >= 0
            gains[positions[chunk].compress(found)] += index.values[
                indices.compress(found)
            ]
        tail = step.parcels(positions.compress(~in_head), length, num_buckets)
        tail_refs.append(
            tail.positions << 32
            | num_requested + arrays.get_parent_indices(tail.counts)
        )
        num_requested += len(tail.counts)
        size = len(tail.buckets)
        requests = (
            np.full(size, origin),
            np.full(size, length),
            tail.buckets,
            tail.grams,
        )
        yield *requests, *[pa.nulls(size)] * 3
    tail_refs = np.sort(np.concatenate(tail_refs))
    refs_per_row = arrays.to_binary_array(
        tail_refs.astype(np.uint32), tail_refs.searchsorted(step.offsets << 32) * 4
    )
    weights = np.add.reduceat(gains, step.offsets[:-1])
    yield np.full(len(row_ids), origin), *[
        pa.nulls(len(row_ids))
    ] * 3, row_ids, weights, refs_per_row


def _look_up_tail_weights(bucket: pa.RecordBatch, width: int) -> Columns:
    """Look up the bucket's stored weights for each request's n-grams, defaulting to zero."""
    stored = bucket.filter(bucket["origin"].is_null())
    requests = bucket.filter(bucket["origin"].is_valid())
    keys, offsets = grams.unpack_grams(
        requests["grams"], bucket["length"][0].as_py() * width
    )
    indices = pc.index_in(keys, stored["grams"].cast(keys.type))
    weights = arrays.to_binary_array(
        stored["weight"].take(indices).fill_null(0).to_numpy(), offsets * 8
    )
    return requests["origin"], requests["length"], requests["bucket"], weights


def _sum_head_and_tail_weights(step: pa.RecordBatch) -> Columns:
    """Compute the total gain of each row in a chunk from its head weight and tail lookups."""
    rows = step.filter(step["row"].is_valid())
    lookup_results = step.filter(step["row"].is_null())
    lookup_results = lookup_results.sort_by(
        [("length", "ascending"), ("bucket", "ascending")]
    )
    weights = arrays.get_bytes_and_offsets(lookup_results["weights"])[0].view(
        np.float64
    )
    tail_refs, offsets = arrays.get_bytes_and_offsets(rows["uses"])
    row_indices = arrays.get_parent_indices(np.diff(offsets) // 4)
    tail_gains = np.bincount(row_indices, weights[tail_refs.view(np.uint32)], len(rows))
    return rows["row"], rows["weight"].to_numpy() + tail_gains
