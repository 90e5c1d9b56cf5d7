import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from editpulse.llm import grams, queries
from editpulse.llm.language_model import TreeSettings, fit_language_model, score_texts
from editpulse.llm.sql import statement
from editpulse.sources.workspace import Workspace
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    assign_fold,
    edge_case_rows,
    run_corpus_sql,
    read_stored_rows,
    table,
    with_clashing_columns,
)

END, RARE = b"", b"rare word"


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END]


def reference_language_model(training, rows, settings):
    """Score rows with a pure-Python model that computes each context's full distribution."""
    counts = Counter(token for text in training for token in tokenize_text(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    frequent = {token for token in counts if counts[token] >= settings.min_count} | {
        END
    }
    unigram = {token: (counts[token] + 0.1) / total for token in frequent}
    unigram[RARE] = 1 - sum(unigram.values())

    def iter_ngrams(text):
        symbols = [
            END,
            *(token if token in frequent else RARE for token in tokenize_text(text)),
        ]
        for i in range(1, len(symbols)):
            yield tuple(symbols[max(i - settings.depth, 0) : i]), symbols[i]

    next_counts = defaultdict(Counter)
    for history, symbol in (ngram for text in training for ngram in iter_ngrams(text)):
        for start in range(len(history)):
            next_counts[history[start:]][symbol] += 1

    @cache
    def distribution(context):
        if not context:
            return unigram
        parent = distribution(context[1:])
        support = next_counts[context].total()
        retained = {
            x: n for x, n in next_counts[context].items() if n >= settings.min_count
        }
        backoff_mass = 1 - sum(parent[x] for x in retained)
        bins = [
            *((retained[x], parent[x]) for x in retained),
            (support - sum(retained.values()), backoff_mass),
        ]
        log_likelihood_ratio = sum(
            count * math.log(count / support / prob) for count, prob in bins if count
        )
        if (
            not retained
            or log_likelihood_ratio <= len(retained) * math.log(support) / 2
        ):
            return parent
        smoothed = {
            x: (retained[x] + 10 * parent[x]) / (support + 10) for x in retained
        }
        return {
            x: smoothed.get(x, parent[x] * (1 - sum(smoothed.values())) / backoff_mass)
            for x in parent
        }

    def score_row(doc_id, text):
        tokens = tokenize_text(text)
        base = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        gain = sum(
            math.log10(distribution(context)[x] / unigram[x])
            for context, x in iter_ngrams(text)
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base,
            base + gain,
        )

    assert all(
        math.isclose(sum(distribution(x).values()), 1) for x in list(next_counts)
    )
    return [score_row(*row) for row in rows]


@pytest.fixture(scope="module")
def training():
    """Random texts with two phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(0)

    def random_phrase():
        rare = f"rare{rng.random():.3}"
        return rng.choice(["red in the Rose", "blue in the sky", *"abcdef", rare])

    return [
        " ".join(random_phrase() for _ in range(rng.randint(0, 12))) for _ in range(400)
    ] + [None]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        with_clashing_columns(table(spark, list(enumerate(training))))
    )


def test_scores_match_reference_on_typical_and_edge_case_rows(spark, training, model):
    rows = edge_case_rows() + list(enumerate(training[:80], start=100))
    scores = score_texts(with_clashing_columns(table(spark, rows)), model)
    assert_same_rows(scores, reference_language_model(training, rows, TreeSettings()))


def test_long_contexts_are_retained_only_when_informative(spark, model):
    docs = table(spark, [(1, "red in the rose"), (2, "red in the sky")])
    likely, unlikely = collect_sorted_rows(score_texts(docs, model))
    assert (
        likely[3] == pytest.approx(unlikely[3], abs=0.2)
        and likely[4] > unlikely[4] + 1.5
    )
    end_symbol = bytes(model.tree.width)
    num_candidates = sum(
        not row.gram.endswith(end_symbol) for row in model.tree.levels[2].collect()
    )
    retained = model.tree.levels[3].filter("is_retained").select("context").distinct()
    assert 2 <= retained.count() < num_candidates / 4


def test_learns_phrase_at_min_count_in_large_corpus(spark):
    texts = ["a " * 100_000] * 90 + ["red in the rose", "blue in the sky"] * 8
    fitted = fit_language_model(table(spark, list(enumerate(texts))))
    docs = table(spark, [(1, "red in the rose"), (2, "red in the sky")])
    likely, unlikely = collect_sorted_rows(score_texts(docs, fitted))
    assert likely[3] == pytest.approx(unlikely[3])
    assert likely[4] > likely[3] + 20 and likely[4] > unlikely[4] + 0.4


@pytest.mark.parametrize("head_size", [0, 6])
def test_tail_words_and_contexts_are_scored_exactly(spark, training, head_size):
    settings = TreeSettings(head_size=head_size)
    fitted = fit_language_model(table(spark, list(enumerate(training))), settings)
    assert len(fitted.head.value.words) <= head_size < fitted.tree.weights.count()
    assert fitted.tail_symbols.count() > 0
    rows = edge_case_rows() + list(enumerate(training[:80], start=100))
    assert_same_rows(
        score_texts(table(spark, rows), fitted),
        reference_language_model(training, rows, settings),
    )


def test_scoring_reuses_texts_encoded_during_fitting(spark, training, monkeypatch):
    settings = TreeSettings(head_size=6)
    rows = edge_case_rows() + list(enumerate(training, start=1000))
    docs = with_clashing_columns(table(spark, rows))
    fitted = fit_language_model(
        docs, settings, learn_from=docs.doc_id.between(1000, 1299)
    )
    monkeypatch.delattr("editpulse.llm.language_model.map_texts")
    assert_same_rows(
        score_texts(docs, fitted),
        reference_language_model(training[:300], rows, settings),
    )


def test_tail_ngram_lookups_are_deduplicated(spark, model):
    width = model.tree.width
    gram = max((bytes(row.gram) for row in model.tree.weights.collect()), key=len)
    rows = [(row, bytes(width) + gram * 100 + bytes(width)) for row in range(50)]
    sequences = table(spark, rows, "row long, symbols binary").coalesce(1)
    workspace = Workspace(spark, "asking")
    gains = model.tree.gains(sequences, 20_000, 0, workspace)
    batches = spark.read.parquet(workspace.path("step-0")).filter(
        f"length = {len(gram) // width}"
    )
    requested, _ = grams.unpack_grams(
        batches.toArrow()["grams"].combine_chunks(), len(gram)
    )
    assert requested.to_pylist().count(gram) == 1
    assert_same_rows(gains, model.tree.gains(sequences, 20_000, 10_000, workspace))


def test_hash_collisions_do_not_merge_distinct_ngrams(monkeypatch):
    monkeypatch.setattr(
        grams, "_hashed", lambda keys, size: np.zeros(len(keys[0]), np.uint64)
    )
    texts = [b"123456789", b"123456789", b"12345678x", b"123456789", b"023456789"]
    [(_, step)] = grams.steps(pa.record_batch({"symbols": texts}), 3, 3)
    positions = np.flatnonzero(step.has_room(3))
    batches = step.parcels(positions, 3, 4)
    gram_counts = zip(
        grams.unpack_grams(batches.grams, 9)[0].to_pylist(), batches.counts, strict=True
    )
    assert sorted(gram for gram, count in gram_counts for _ in range(count)) == sorted(
        texts
    )
    index = grams.GramIndex.of(
        pa.array([b"123", *texts[1:3]]), np.array([1.0, 2.0, 3.0]), 9
    )
    indices = index.places(step.keys(positions, 3))
    assert index.values[indices[:4]].tolist() == [2, 2, 3, 2] and indices[4] == -1


def test_fitting_and_scoring_handle_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, []))
    [row] = collect_rows(score_texts(table(spark, [(1, "a b")]), empty_model))
    assert row == pytest.approx((1, 3, 0, 0, 0))
    assert collect_rows(score_texts(table(spark, []), model)) == []


def test_query_matches_unigram_sql_and_improves_held_out_scores(spark, sample_dir):
    held_out_ids = [
        n
        for (n,) in read_stored_rows(sample_dir, "documents", "doc_id")
        if assign_fold(n, 10) == 0
    ]
    sql = statement("unigram_scores")
    scores = queries.language_scores(spark, sample_dir).toArrow()
    expected = run_corpus_sql(
        sample_dir, sql, held_out=pa.table({"doc_id": held_out_ids})
    )
    assert_same_table(scores.drop_columns("score"), expected)
    assert sum(row[6] - row[5] for row in collect_rows(scores) if row[1]) > 0
