"""Exact deduplication by a tree merge of sorted digest runs, using only the DataFrame API.

Each input partition is aggregated into a run with one entry per distinct text. Runs are then
shuffled in binomial rounds: partitions whose ids differ in one digit split their runs by digest
range, and each merges one of the ranges. Unlike a plain tree merge, which collects all data at the
root, each round narrows a run's digest range. Partitions therefore stay balanced, and a merge sees
at most `fan_in` entries per text regardless of how many duplicates it has.

At every level, entries with equal digests are merged only if their lengths and SHA-256 also match,
and the preferred id is retained. Finally, the texts in each group are compared byte for byte.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lower,
    octet_length,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    unhex,
    xxhash64,
)

from editpulse.llm.documents import select_id_and_text, row_key, select_rows_by_keys
from editpulse.operators.hot_keys import salted_lookup_join, with_group_aggregates
from editpulse.session import get_shuffle_partitions
from editpulse.sources.workspace import Workspace

KeepStrategy = Literal["smallest", "largest"]

_KEEP_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}
_DEDUP_KEY_COLUMNS = ["digest", "length", "sha256"]


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fan_in: int = 32,
    compare_texts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    In each group of identical texts, the row with the smallest or largest id is kept, as set by
    `keep`. Null and empty texts form one group. A null id is kept only if all ids in the group are
    null. Duplicate rows count towards `group_size` and get the same result. Other columns are
    ignored, and empty input returns no rows. Text comparison is the only step that shuffles the
    texts; if `compare_texts` is false, texts with equal SHA-256 are assumed to be identical.
    """
    workspace = Workspace(docs.sparkSession, "exact-dedup")
    texts = select_id_and_text(docs, id_column, text_column)
    marked = _mark_duplicates(texts, workspace, keep, fan_in, compare_texts)
    sha256 = lower(F.hex("sha256")).alias("text_sha256")
    doc_id = col("id").alias(id_column)
    return workspace.finish(
        marked.select(doc_id, "keep_id", "group_size", "kept", sha256)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fan_in: int = 32,
    compare_texts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows kept by `mark_exact_duplicates`. Duplicate rows appear only once."""
    workspace = Workspace(docs.sparkSession, "exact-dedup")
    texts = select_id_and_text(docs, id_column, text_column)
    kept_keys = (
        _mark_duplicates(texts, workspace, keep, fan_in, compare_texts)
        .filter("kept")
        .select("row_key")
    )
    return select_rows_by_keys(
        docs, workspace.finish(kept_keys), id_column, text_column
    )


def digests(text: Column) -> list[Column]:
    """Return the `digest` sort key, plus `length` and `sha256` to detect digest collisions."""
    return [
        xxhash64(text).alias("digest"),
        octet_length(text).alias("length"),
        unhex(sha2(text, 256)).alias("sha256"),
    ]


def _mark_duplicates(
    texts: DataFrame,
    workspace: Workspace,
    keep: KeepStrategy,
    fan_in: int,
    compare_texts: bool,
) -> DataFrame:
    if keep not in _KEEP_ID_AGGREGATES or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    partition_id = spark_partition_id().alias("run")
    entries = workspace.save(
        texts.select("id", row_key(), partition_id, *digests(col("text")))
    )
    groups = _merge_runs(entries, keep, fan_in)
    marked = salted_lookup_join(
        entries.drop("run"), groups, _DEDUP_KEY_COLUMNS, ["id"], "inner"
    )
    if compare_texts:
        marked = _resolve_hash_collisions(
            workspace.save(marked), texts, workspace, keep
        )
    return marked.withColumn("kept", col("id").eqNullSafe(col("keep_id")))


def _merge_runs(entries: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Merge runs into one row per deduplication key, with its `keep_id` and `group_size`."""
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    num_rounds = max(2, math.ceil(math.log(num_partitions, fan_in)))
    radix = min(fan_in, max(2, math.ceil(num_partitions ** (1 / num_rounds))))
    num_runs = radix**num_rounds
    final_run = shiftright(shiftrightunsigned("digest", 32) * num_runs, 32)

    leaves = entries.groupBy((col("run") % num_runs).alias("run"), *_DEDUP_KEY_COLUMNS)
    runs = leaves.agg(
        _KEEP_ID_AGGREGATES[keep]("id").alias("keep_id"), count("*").alias("group_size")
    )
    for digit_idx in reversed(range(num_rounds)):
        stride = radix**digit_idx
        run_digit, final_digit = (
            floor(run / stride) % radix for run in (col("run"), final_run)
        )
        next_run = (col("run") + (final_digit - run_digit) * stride).cast("int")
        shuffled = runs.withColumn("run", next_run).repartitionById(num_runs, "run")
        runs = _merge_adjacent_duplicates(shuffled, keep)
    return runs.drop("run")


def _merge_adjacent_duplicates(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Sort each partition and merge adjacent entries with the same deduplication key."""
    key_window = Window.partitionBy(*_DEDUP_KEY_COLUMNS, "run").orderBy("keep_id")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = runs.select(
        "run",
        *_DEDUP_KEY_COLUMNS,
        _KEEP_ID_AGGREGATES[keep]("keep_id").over(full_window).alias("keep_id"),
        F.sum("group_size").over(full_window).alias("group_size"),
        row_number().over(key_window).alias("entry"),
    )
    return merged.filter("entry = 1").drop("entry")


def _resolve_hash_collisions(
    marked: DataFrame, texts: DataFrame, workspace: Workspace, keep: KeepStrategy
) -> DataFrame:
    """Compare the texts within each group, and regroup by text wherever they differ."""
    duplicate_keys = marked.filter("group_size > 1").select("row_key")
    duplicates = texts.select("*", row_key()).join(
        duplicate_keys.hint("shuffle_hash"), "row_key", "left_semi"
    )
    duplicates = workspace.save(duplicates.select("*", *digests(col("text"))))
    text_counts = duplicates.groupBy(*_DEDUP_KEY_COLUMNS).agg(
        count_distinct("text").alias("texts")
    )
    collisions = workspace.save(text_counts.filter("texts > 1"))
    if collisions.isEmpty():
        return marked
    colliding_rows = duplicates.join(collisions, _DEDUP_KEY_COLUMNS, "left_semi")
    aggs = _KEEP_ID_AGGREGATES[keep]("id").alias("keep_id"), count("*").alias(
        "group_size"
    )
    regrouped = with_group_aggregates(colliding_rows, ["text"], ["id"], *aggs).drop(
        "text"
    )
    return marked.join(collisions, _DEDUP_KEY_COLUMNS, "left_anti").unionByName(
        regrouped
    )
