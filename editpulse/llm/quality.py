"""Score document quality with a conditional random field (CRF) over lines.

The CRF labels each line good or bad based on its own features and its neighbours' features and
labels. A document's score is the length-weighted mean of its lines' marginal probabilities of being
good, computed by forward-backward. This is the expected fraction of good text in the document.

Lines inherit document-level labels, so labels never change within a document and the CRF would
learn that such transitions are impossible. Training chains are therefore built by concatenating the
labelled documents in random order and splitting the result, which yields real label transitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    floor,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from editpulse.llm import arrays
from editpulse.llm.crf import LinearChainCRF, fit_crf
from editpulse.llm.documents import select_id_and_text, text_or_empty
from editpulse.llm.line_features import (
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from editpulse.llm.tasks import map_texts, make_text_udf

DEFAULT_THRESHOLD = 0.3

_LINES_PER_TRAINING_CHAIN = 32

# Log odds at which a probability rounds to 1.
_MAX_LOG_ODDS = 40.0

# Feature extraction allocates several per-byte arrays; small batches keep them in the CPU cache.
_BYTES_PER_STEP = 256 << 10


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. Features are clipped to the training range and then standardised."""

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    field: LinearChainCRF

    def line_probabilities(self, lines: LineFeatures) -> np.ndarray:
        """Return the probability that each line is good."""
        scaled = (
            np.clip(lines.features, self.low, self.high) - self.mean
        ) / self.deviation
        return self.field.marginals(
            add_neighbour_features(scaled, lines.counts), lines.counts
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, weighting lines by their length including the newline."""
        lines = extract_line_features(texts)
        text_idx = arrays.get_parent_indices(lines.counts)
        weights = lines.lengths + 1
        weighted_sums = np.bincount(text_idx, weights * self.line_probabilities(lines))
        return weighted_sums / np.bincount(text_idx, weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_lines: int = 80_000,
    penalty: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a quality model on the documents that `labels` marks as good (1) or bad (0).

    Training data is sampled by ID hash, up to `max_documents` documents and `max_lines` lines.
    Chunks of lines are taken round-robin across documents, so a few very long documents cannot
    dominate the sample. Other label values, null IDs and IDs with conflicting labels are ignored.
    If only one class is present, every score equals that label; with no examples, every score is 0.5.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    mean_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(texts, "id", "left_semi")
    sampled_labels = valid_labels.orderBy(xxhash64("id")).limit(max_documents)

    featurized = map_texts(
        texts.join(broadcast(sampled_labels), "id"),
        _extract_feature_rows,
        "lines array<array<float>>",
    )
    sample = _sample_lines(featurized, max_lines)
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return _fit(features, sample["label"].to_numpy().astype(np.int64), penalty)


def _sample_lines(featurized: DataFrame, max_lines: int) -> pa.Table:
    """Collect the `label` and `features` of up to `max_lines` lines, ordered by document."""
    n_chunks = ceil(size("lines") / _LINES_PER_TRAINING_CHAIN)
    hashed = featurized.withColumns({"draw": xxhash64("id"), "stretches": n_chunks})
    lines = hashed.select("*", posexplode("lines").alias("line", "features")).drop(
        "lines"
    )
    first_chunk = pmod("draw", "stretches")
    chunk_rank = pmod(
        floor(col("line") / _LINES_PER_TRAINING_CHAIN) - first_chunk, "stretches"
    )
    sample = lines.orderBy(chunk_rank, "draw", "line").limit(max_lines).toArrow()
    return sample.sort_by([("draw", "ascending"), ("line", "ascending")])


def _extract_feature_rows(texts: pa.Array) -> list[pa.Array]:
    features, _, counts = extract_line_features(texts)
    rows = arrays.to_list_array(
        features.ravel(), np.full(len(features), features.shape[1])
    )
    return [arrays.to_list_array(rows, counts)]


def _fit(flat_features: np.ndarray, labels: np.ndarray, penalty: float) -> QualityModel:
    if len(np.unique(labels)) < 2:
        return _build_constant_model(_MAX_LOG_ODDS * np.sign(np.sum(labels - 0.5)))
    features = flat_features.reshape(len(labels), -1).astype(float)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    chain_lengths = np.bincount(np.arange(len(labels)) // _LINES_PER_TRAINING_CHAIN)
    inputs = add_neighbour_features((features - mean) / std, chain_lengths)
    crf = fit_crf(inputs, labels, chain_lengths, penalty)
    return QualityModel(features.min(axis=0), features.max(axis=0), mean, std, crf)


def _build_constant_model(log_odds: float) -> QualityModel:
    blank = extract_line_features(pa.array([""]))
    weights = (
        log_odds
        * add_neighbour_features(np.zeros_like(blank.features), blank.counts)[0]
    )
    return QualityModel(*np.ones((4, 1)), LinearChainCRF(weights, np.zeros((2, 2))))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, `score` and `predicted` (1 if the score meets `threshold`, else 0).

    The score depends only on the text. Blank lines are skipped, and a null or blank text is scored
    as one empty line. Null IDs and duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows. No shuffle is required.
    """
    scored = docs.select(
        id_column, _build_score_column(docs, model, text_column).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def score_lines(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID and `line_scores`, the probability that each non-blank line is good."""

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        lines = extract_line_features(texts)
        return [arrays.to_list_array(model.line_probabilities(lines), lines.counts)]

    texts = select_id_and_text(docs, id_column, text_column)
    scored = map_texts(texts, score_batch, "line_scores array<double>", _BYTES_PER_STEP)
    return scored.withColumnRenamed("id", id_column)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows for which `score_quality` predicts 1."""
    return docs.filter(_build_score_column(docs, model, text_column) >= threshold)


def _build_score_column(
    docs: DataFrame, model: QualityModel, text_column: str
) -> Column:
    score_udf = make_text_udf(
        docs.sparkSession, model.scores, "double", _BYTES_PER_STEP
    )
    return score_udf(text_or_empty(text_column))
