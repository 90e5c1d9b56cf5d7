import random
from itertools import pairwise, product

import numpy as np
import pytest

from editpulse.llm import quality, queries
from editpulse.llm.crf import LinearChainCRF, negative_log_likelihood
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assign_fold,
    edge_case_rows,
    prose,
    read_stored_rows,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, sentences):
    """Generate low-quality text by inserting symbols between the words of normal prose."""
    return prose(rng, sentences).replace(" ", rng.choice(["$$$ ", " | ", "### "]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(2, 20))) for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (999, 0),
        (1, None),
        (2, 1),
    ]
    return quality.fit_quality_model(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA)
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 4])
    features = rng.normal(size=(8, 2))
    labels = rng.integers(0, 2, 8)
    parameters = rng.normal(size=6)
    all_labellings = np.array(list(product([0, 1], repeat=8)))
    edges = [pair for pair in pairwise(range(8)) if pair[1] not in (3, 4)]

    def potential(params, labelling):
        transition_score = sum(
            params[2 + 2 * labelling[..., a] + labelling[..., b]] for a, b in edges
        )
        return np.exp(labelling @ features @ params[:2] + transition_score)

    def loss(params):
        return -np.log(
            potential(params, labels) / potential(params, all_labellings).sum()
        )

    crf = LinearChainCRF(parameters[:2], parameters[2:].reshape(2, 2))
    expected = np.average(
        all_labellings, axis=0, weights=potential(parameters, all_labellings)
    )
    assert crf.marginals(features, lengths) == pytest.approx(expected)
    nll, gradient = negative_log_likelihood(crf, features, labels, lengths)
    steps = np.eye(6) / 1e6
    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert nll == pytest.approx(loss(parameters))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(1)
    lines = [
        generate(rng, 3).replace("\n", " ")
        for generate in [prose] * 5 + [junk] * 3 + [prose] * 2
    ]
    docs = table(spark, [(1, "\n\n".join(lines))])
    [(_, line_scores)] = collect_rows(quality.score_lines(docs, model))
    assert np.round(line_scores).tolist() == [1] * 5 + [0] * 3 + [1] * 2
    expected_score = np.average(line_scores, weights=[len(line) + 1 for line in lines])
    assert_same_rows(quality.score_quality(docs, model), [(1, expected_score, 1)])


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        table(spark, edge_case_rows() + [(10, junk(random.Random(2), 9))])
    )
    scores = collect_rows(quality.score_quality(docs, model))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert scores[0][1] == scores[1][1] == scores[2][1]
    assert (scores[4][2], scores[-1][2]) == (1, 0)
    accepted = [
        row for row, scored in zip(collect_rows(docs), scores, strict=True) if scored[2]
    ]
    assert_same_rows(quality.drop_low_quality(docs, model), accepted)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(4, 0), (4, 1)], 0.5), ([(1, 1)], 1)]
)
def test_insufficient_labels_produce_constant_model(spark, labels, score):
    docs = with_clashing_columns(table(spark, edge_case_rows()))
    fitted = quality.fit_quality_model(
        docs, with_clashing_columns(table(spark, labels, LABELS_SCHEMA))
    )
    scores = [row[1] for row in collect_rows(quality.score_quality(docs, fitted))]
    assert scores == pytest.approx([score] * len(edge_case_rows()), abs=0.01)


def test_long_documents_do_not_dominate_training_sample(spark):
    rng = random.Random(3)
    docs = [(n, prose(rng, 1500) if n % 5 else junk(rng, 60)) for n in range(20)]
    labels = table(spark, [(n, int(n % 5 > 0)) for n in range(20)], LABELS_SCHEMA)
    fitted = quality.fit_quality_model(table(spark, docs), labels, max_lines=640)
    predicted = quality.score_quality(table(spark, docs), fitted).select(
        "doc_id", "predicted"
    )
    assert_same_rows(predicted, collect_rows(labels))


def test_empty_input_returns_no_rows(spark, model):
    assert collect_rows(quality.score_quality(table(spark, []), model)) == []


def test_query_meets_held_out_accuracy_and_recall_thresholds(spark, sized_dirs):
    labels = dict(read_stored_rows(sized_dirs[-1], "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, sized_dirs[-1]))
    assert all(
        held_out == (assign_fold(doc_id, 5) == 0) for doc_id, held_out, _, _ in rows
    )
    eval_pairs = [
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    ]
    assert np.mean([label == predicted for label, predicted in eval_pairs]) > 0.93
    assert np.mean([predicted for label, predicted in eval_pairs if label]) > 0.98
