import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from editpulse.llm import arrays, queries
from editpulse.llm.dart_minhash import compute_signatures
from editpulse.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    min_reachable_nodes,
    edge_case_rows,
    read_stored_rows,
    table,
    with_clashing_columns,
    words,
)


def reference_near_dedup(rows):
    """Cluster texts by exact weighted Jaccard similarity over all pairs that share a shingle."""
    shingle_counts = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        tokens = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        shingle_counts.append(
            Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        )
        for shingle in shingle_counts[-1]:
            inverted_index[shingle].append(row_index)
    sizes = [counts.total() for counts in shingle_counts]
    overlaps = Counter()
    for shingle, row_indices in inverted_index.items():
        for left, right in combinations(row_indices, 2):
            overlaps[left, right] += min(
                shingle_counts[left][shingle], shingle_counts[right][shingle]
            )
    edges = [
        (a, b) for (a, b), n in overlaps.items() if n / (sizes[a] + sizes[b] - n) >= 0.8
    ]

    clusters = defaultdict(list)
    roots = min_reachable_nodes(len(rows), edges)
    for (doc_id, _), root in zip(rows, roots, strict=True):
        clusters[root].append(doc_id)
    min_ids = {
        root: min(set(ids) - {None}, default=None) for root, ids in clusters.items()
    }
    return [
        (n, min_ids[x], len(clusters[x]), n == min_ids[x])
        for (n, _), x in zip(rows, roots)
    ]


def mutate_copy(rng, original, num_changes):
    copy = list(original)
    for index in rng.sample(range(len(copy)), num_changes):
        copy[index] = f"new{rng.random()}"
    return copy


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(scale):
    weights = np.random.default_rng(0).exponential(scale, (2, 40))
    elements = arrays.mix64(np.tile(np.arange(1, 41, dtype=np.uint64), 2))
    left, right = compute_signatures(
        np.repeat([0, 1], 40), elements, weights.ravel(), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.025)
    assert (
        compute_signatures(np.zeros(40, int), elements[:40], weights[0], 1, 4000)
        == left
    ).all()


def test_threshold_is_exact_and_shingles_are_weighted_by_count(spark):
    base = [f"w{n}" for n in range(104)]
    texts = [base, base[:84], [x + "x" for x in base], [x + "X" for x in base[:83]]]
    texts += [["la"] * 50, ["la"] * 55, ["la"] * 200]
    marked = mark_near_duplicates(table(spark, list(enumerate(map(" ".join, texts)))))
    assert_same_rows(
        marked.select("doc_id", "class_id"), list(enumerate([0, 0, 2, 3, 4, 4, 6]))
    )


def test_skewed_buckets_do_not_miss_duplicates(spark):
    rng = random.Random(2)
    original = words(rng, 120)
    passage = words(rng, 100)
    texts = [mutate_copy(rng, original, rng.choice([1, 1, 2, 4])) for _ in range(120)]
    texts += [passage + words(rng, rng.randint(11, 60)) for _ in range(120)]
    for _ in range(30):
        texts.append(mutate_copy(rng, texts[-1], 2))
    rows = list(enumerate(map(" ".join, texts)))
    expected = reference_near_dedup(rows)
    assert 50 < sum(row[3] for row in expected) < 200
    assert_same_rows(
        mark_near_duplicates(table(spark, rows), NearDedupConfig(block_texts=2)),
        expected,
    )


def test_edge_case_rows_are_clustered_and_deduplicated_with_all_columns(spark):
    rows = edge_case_rows() + [(10, edge_case_rows()[-2][1].upper() + " and more")]
    docs = with_clashing_columns(table(spark, rows))
    expected = reference_near_dedup(rows)
    assert_same_rows(mark_near_duplicates(docs), expected)
    deduped_rows = {
        row for row, marked in zip(rows, expected, strict=True) if marked[3]
    }
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *CLASHING_NAMES) for row in deduped_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mark_near_duplicates(table(spark, []))) == []


def test_query_matches_reference(spark, sample_dir):
    expected = reference_near_dedup(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
