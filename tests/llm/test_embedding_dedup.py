import math

import numpy as np

from editpulse.llm import queries
from editpulse.llm.embedding_dedup import PivotIndex, mark_similar_vectors
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    min_reachable_nodes,
    read_stored_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosines(rng, vectors, cosines):
    """Return unit vectors with exactly the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def reference_embedding_dedup(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    roots = min_reachable_nodes(len(vectors), zip(*np.nonzero(adjacency), strict=True))
    return [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]


def run_embedding_dedup(spark, vectors, **options):
    df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return collect_sorted_rows(mark_similar_vectors(df, **options))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(3000, 64)))
    neighbors = vectors_at_cosines(
        rng, originals, np.repeat([0.950001, 0.949999], [2000, 1000])
    )
    match_counts = [
        row[1] for row in run_embedding_dedup(spark, np.vstack([originals, neighbors]))
    ]
    assert np.mean(match_counts[:2000]) >= 0.98
    assert max(match_counts) == 1 and not any(match_counts[2000:3000])


def test_dense_cluster_with_outliers_and_exact_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    background = normalize_vectors(rng.normal(size=(600, 32)))
    centroid = np.repeat(background[:1], 400, axis=0)
    cluster = vectors_at_cosines(
        rng, centroid, np.append(np.full(340, 0.998), rng.uniform(0.96, 0.99, 60))
    )
    vectors = np.vstack(
        [
            background,
            cluster,
            cluster[-5:],
            3 * background[:9],
            np.repeat(background[7:8], 50, 0),
        ]
    )
    index = PivotIndex(posted=8, block_vectors=40)
    assert_same_rows(
        run_embedding_dedup(spark, vectors, index=index),
        reference_embedding_dedup(vectors),
    )


def test_quantization_loses_no_matches_when_one_dimension_dominates(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(300, 201))
    originals[np.arange(300), rng.integers(201, size=300)] = 25
    neighbors = vectors_at_cosines(
        rng, normalize_vectors(originals), np.tile([0.9500001, 0.9499999], 150)
    )
    vectors = np.vstack([originals, neighbors])
    single_pivot_index = PivotIndex(max_pivots=1, block_vectors=200)
    assert_same_rows(
        run_embedding_dedup(spark, vectors, index=single_pivot_index),
        reference_embedding_dedup(vectors),
    )


def test_invalid_vectors_have_no_matches_and_edge_case_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    rows = list(enumerate(invalid_vectors * 2, start=100))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (1, [1, 0]),
        (1, [1, 0]),
        (None, [1e300, 1e298]),
        (2, [1e-300, 0]),
        (3, [1, 0, 0]),
    ]
    rows += [(4, [-1, 0]), (None, None), (5, [1] * 5000)]
    expected += [(1, 3, 1, True)] * 2 + [
        (None, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(4, 0, 4, True), (None, 0, None, True), (5, 0, 5, True)]
    result = mark_similar_vectors(with_clashing_columns(table(spark, rows, SCHEMA)))
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_dedup(spark, np.empty((0, 2))) == []


def test_similar_vectors_query_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *sorted(read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    assert ids == tuple(range(len(ids)))
    assert_same_rows(
        queries.similar_vectors(spark, sample_dir),
        reference_embedding_dedup(np.array(vectors)),
    )
