import hashlib

import pytest
from pyspark.sql.functions import lit

from editpulse.llm import exact_dedup, queries
from editpulse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from editpulse.llm.sql import statement
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    CLASHING_NAMES,
    edge_case_rows,
    run_corpus_sql,
    table,
    with_clashing_columns,
)

ROWS = edge_case_rows() + [
    (100 + n, "hot" if n % 3 == 0 else f"text {n % 50}") for n in range(600)
]


def reference_exact_dedup(rows, select_id):
    def mark_row(doc_id, text):
        group = [other_id for other_id, other in rows if (other or "") == text]
        keep_id = select_id(
            (member for member in group if member is not None), default=None
        )
        sha256 = hashlib.sha256(text.encode()).hexdigest()
        return doc_id, keep_id, len(group), doc_id == keep_id, sha256

    return [mark_row(doc_id, text or "") for doc_id, text in rows]


@pytest.mark.parametrize(
    ("keep", "best", "fan_in", "compare_texts"),
    [("smallest", min, 2, False), ("largest", max, 32, True)],
)
def test_tree_aggregation_matches_reference(spark, keep, best, fan_in, compare_texts):
    docs = with_clashing_columns(table(spark, ROWS)).repartition(11)
    marked = mark_exact_duplicates(
        docs, keep=keep, fan_in=fan_in, compare_texts=compare_texts
    )
    assert_same_rows(marked, reference_exact_dedup(ROWS, best))


@pytest.mark.parametrize("colliding", [{"digest"}, {"digest", "sha256"}])
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch, colliding):
    original_digests = exact_dedup.digests

    def colliding_digests(text):
        columns = zip(
            ["digest", "length", "sha256"], original_digests(text), strict=True
        )
        return [
            lit(-(2**40)).alias(name) if name in colliding else col
            for name, col in columns
        ]

    monkeypatch.setattr(exact_dedup, "digests", colliding_digests)
    marked = mark_exact_duplicates(
        table(spark, ROWS), compare_texts="sha256" in colliding
    )
    assert_same_rows(
        marked.drop("text_sha256"),
        [row[:4] for row in reference_exact_dedup(ROWS, min)],
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    expected = {
        row
        for row, marked in zip(ROWS, reference_exact_dedup(ROWS, min), strict=True)
        if marked[3]
    }
    result = drop_exact_duplicates(with_clashing_columns(table(spark, ROWS)))
    assert_same_rows(result, [(*row, *CLASHING_NAMES) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, statement("exact_duplicates"))
    assert_same_table(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)
