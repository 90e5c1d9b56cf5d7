"""Score texts with a word-level probabilistic suffix tree fitted on the full training corpus.

A token is either an ASCII-whitespace-delimited word, with A-Z lowercased, or the end-of-text
marker. The root of the tree is the additively smoothed unigram distribution. Each deeper level is
counted in one pass. In those levels, words with at least `min_count` occurrences get their own
symbol. All other words share a rare symbol, whose probability is split among them according to the
unigram distribution.

The vocabulary and tree levels grow with the corpus, so they remain DataFrames. Only their most
frequent entries (the *head*) are broadcast; the rest (the *tail*) are looked up with joins.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from editpulse.llm import arrays, grams
from editpulse.llm.documents import select_id_and_text, text_or_empty
from editpulse.llm.lookups import Sieve, split_head_and_tail
from editpulse.llm.suffix_tree import END_SYMBOL, SuffixTree, TreeSettings
from editpulse.llm.tasks import Columns, flat_map_texts, map_batches, map_texts
from editpulse.sources.workspace import Workspace

_RARE_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2

# Words are never empty, so the empty string is a safe end-of-text marker in the word counts.
_END_TOKEN = ""

# Larger batches than usual improve map-side aggregation and rebuild the head index less often.
_BYTES_PER_STEP = 8 << 20

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33

_ENCODED_SCHEMA = (
    "symbols binary, pending array<struct<position: long, word: string>>, "
    "n_tokens long, head_score double, n_others long, other_words array<string>"
)
_SCORING_COLUMNS = ["id", "n_tokens", "head_score", "n_others", "other_words"]


@dataclass(frozen=True)
class _HeadVocabulary:
    """The most frequent words, plus a Bloom filter of the remaining words that have a symbol.

    The last entry of `symbols` and `log_probabilities` is the fallback for words not in `words`.
    """

    words: pa.Array
    symbols: np.ndarray
    log_probabilities: np.ndarray
    end_log_probability: float
    tail: Sieve
    width: int


@dataclass(frozen=True)
class _EncodedCorpus:
    """Encoded ID and text `columns` of `docs`, saved during fitting for reuse in scoring."""

    docs: DataFrame
    columns: tuple[str, str]
    encoded: DataFrame
    sequences: DataFrame


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. `word_counts` holds the full vocabulary as `word` and `count`."""

    tree: SuffixTree
    head: Broadcast
    tail_symbols: DataFrame
    word_counts: DataFrame
    train_tokens: int
    smoothed_total: float
    settings: TreeSettings
    corpus: _EncodedCorpus | None = None


def fit_language_model(
    docs: DataFrame,
    settings: TreeSettings = TreeSettings(),
    *,
    text_column: str = "text",
    learn_from: Column | None = None,
    id_column: str = "doc_id",
) -> LanguageModel:
    """Fit a model on all rows, including duplicates. A null text contributes only an end token.

    If `learn_from` is set, only rows matching that predicate are used for training. The model then
    retains all rows in encoded form, with their `id_column`, so scoring the same `docs` avoids
    another scan.

    A model fitted on empty input assigns probability 1 to its only outcome, the unknown token.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "language-model")
    train_docs = docs if learn_from is None else docs.filter(learn_from)
    texts = train_docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = flat_map_texts(
        texts, _count_words, "word string, count long", _BYTES_PER_STEP
    )
    word_counts = workspace.save(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    count = col("count")
    is_end = col("word") == _END_TOKEN
    has_symbol = (count >= settings.min_count) & ~is_end
    sums = map(F.sum, (count, when(is_end, count), when(~has_symbol & ~is_end, count)))
    vocab_size, n_tokens, n_end, n_rare = word_counts.agg(
        F.count("*"), *map(zeroifnull, sums)
    ).first()
    smoothed_total = n_tokens + settings.pseudo_count * (vocab_size + 1)

    words, n_words = _assign_symbol_ids(word_counts.filter(has_symbol), workspace)
    words = words.withColumn(
        "probability", (count + settings.pseudo_count) / smoothed_total
    )
    width = ((_FIRST_WORD_SYMBOL + n_words).bit_length() + 7) // 8
    end_prob = (n_end + settings.pseudo_count) / smoothed_total
    # The rare symbol covers words below `min_count` as well as the unknown word.
    rare_prob = (
        n_rare + settings.pseudo_count * max(vocab_size - n_words, 1)
    ) / smoothed_total
    special_symbols = pa.table(
        {
            "symbol": [END_SYMBOL, _RARE_SYMBOL],
            "count": [n_end, n_rare],
            "probability": [end_prob, rare_prob],
        }
    )
    root = spark.createDataFrame(special_symbols).unionByName(words.drop("word"))
    root = root.withColumn("gram", grams.symbol_to_gram(col("symbol"), width)).drop(
        "symbol"
    )

    head_words, tail = split_head_and_tail(words, settings.head_size)
    head = spark.sparkContext.broadcast(
        _HeadVocabulary(
            head_words["word"].combine_chunks(),
            np.append(head_words["symbol"].to_numpy(), _RARE_SYMBOL),
            np.append(np.log10(head_words["probability"].to_numpy()), 0),
            math.log10(end_prob),
            Sieve.of(tail.select("word"), _hash_words),
            width,
        )
    )
    if learn_from is None:
        *intermediates, sequences = _encode(texts, head, tail, workspace, [])
        corpus = None
    else:
        ids = col(id_column).alias("id")
        text = text_or_empty(text_column).alias("text")
        texts = docs.select(ids, text, learn_from.alias("learnt"))
        encoded, _, sequences = _encode(
            texts, head, tail, workspace, _SCORING_COLUMNS, ["learnt"]
        )
        intermediates = []
        corpus = _EncodedCorpus(docs, (id_column, text_column), encoded, sequences)
        sequences = sequences.filter("learnt")
    tree = SuffixTree.grow(sequences, root, width, n_tokens, settings)
    workspace.discard(*intermediates)
    return LanguageModel(
        tree, head, tail, word_counts, n_tokens, smoothed_total, settings, corpus
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the full text, including its end token. `base_score` is the
    equivalent under the unigram distribution. `n_known` counts the tokens seen in training. A null
    or empty text has one token. Null IDs and duplicate rows are scored normally, other columns are
    ignored, and empty input returns no rows.
    """
    workspace = Workspace(docs.sparkSession, "language-scores")
    corpus = model.corpus
    if corpus and corpus.docs is docs and corpus.columns == (id_column, text_column):
        encoded = corpus.encoded
        sequences = corpus.sequences
    else:
        texts = select_id_and_text(docs, id_column, text_column)
        encoded, _, sequences = _encode(
            texts, model.head, model.tail_symbols, workspace, _SCORING_COLUMNS
        )
    (n_tokens,) = encoded.agg(zeroifnull(F.sum("n_tokens"))).first()
    gains = model.tree.gains(sequences, n_tokens, model.settings.head_size, workspace)

    # Head words are excluded from this join, so none of its join keys was a hot key in training.
    other_words = encoded.select("row", explode("other_words").alias("word"))
    known_words = other_words.join(model.word_counts, "word")
    pseudo_count = model.settings.pseudo_count
    log_ratio_to_unknown = log10(col("count") / pseudo_count + 1)
    known_word_stats = known_words.groupBy("row").agg(
        F.count("*").alias("known_others"),
        F.sum(log_ratio_to_unknown).alias("above_unknown"),
    )

    n_others = col("n_others")
    unknown_score = n_others * math.log10(pseudo_count / model.smoothed_total)
    base_score = col("head_score") + unknown_score + zeroifnull("above_unknown")
    n_known_in_head = col("n_tokens") - n_others if model.train_tokens else lit(0)
    scores = encoded.join(gains, "row").join(known_word_stats, "row", "left")
    scores = scores.select(
        col("id").alias(id_column),
        "n_tokens",
        (n_known_in_head + zeroifnull("known_others")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )
    return workspace.finish(scores)


def _assign_symbol_ids(words: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    """Assign contiguous symbol IDs using partition offsets. Return the words and their count."""
    indexed = workspace.save(words.withColumn("mark", monotonically_increasing_id()))
    partition_id = shiftright("mark", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = arrays.counts_to_offsets(
        [sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)]
    )
    symbol = (
        _FIRST_WORD_SYMBOL + lit(offsets)[partition_id] + col("mark") % (1 << _ROW_BITS)
    )
    return indexed.withColumn("symbol", symbol).drop("mark"), int(offsets[-1])


def _encode(
    texts: DataFrame,
    head: Broadcast,
    tail: DataFrame,
    workspace: Workspace,
    extra_columns: Sequence[str],
    tag_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encode texts as symbols using the broadcast `head`, falling back to a join with `tail`.

    Returns two materialized intermediates and a DataFrame, derived from them, of each text's `row`
    and `symbols`. The first intermediate has every `row` with `extra_columns`; the second has only
    the rows that needed the join. All three include `tag_columns`.
    """
    width = head.value.width
    encoded = map_texts(
        texts,
        lambda batch: _encode_with_head_vocabulary(batch, head.value),
        _ENCODED_SCHEMA,
        _BYTES_PER_STEP,
    )
    row_id = monotonically_increasing_id().alias("row")
    encoded = workspace.save(
        encoded.select(row_id, "symbols", "pending", *extra_columns, *tag_columns)
    )

    def fill_tail_symbols(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = arrays.get_bytes_and_offsets(batch["symbols"])
        positions, symbols = (
            column.to_numpy() for column in batch["found"].flatten().flatten()
        )
        row_idx = arrays.get_parent_indices(
            batch["found"].value_lengths().fill_null(0).to_numpy()
        )
        filled = data.reshape(-1, width).copy()
        filled[offsets[row_idx] // width + positions] = grams.pack_symbols(
            symbols, width
        )
        yield batch["row"], arrays.to_binary_array(
            filled.ravel(), offsets
        ), *batch.select(tag_columns).columns

    tail_matches = (
        encoded.select("row", inline("pending")).join(tail, "word").groupBy("row")
    )
    tail_matches = tail_matches.agg(
        collect_list(struct("position", "symbol")).alias("found")
    )
    has_pending = size("pending") > 0
    head_resolved = encoded.filter(~has_pending).select("row", "symbols", *tag_columns)
    pending_rows = (
        encoded.filter(has_pending)
        .select(head_resolved.columns)
        .join(tail_matches, "row", "left")
    )
    tail_resolved = workspace.save(
        map_batches(pending_rows, fill_tail_symbols, head_resolved.schema)
    )
    return encoded, tail_resolved, head_resolved.union(tail_resolved)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flattened array of words and the word count of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    counts = np.diff(arrays.counts_to_offsets(is_word)[split.offsets.to_numpy()])
    return split.flatten().filter(is_word), counts


def _count_words(texts: pa.Array) -> list:
    words, counts = _split_words(texts)[0].value_counts().flatten()
    end_token = pa.array([_END_TOKEN], words.type)
    return [pa.concat_arrays([words, end_token]), np.append(counts, len(texts))]


def _hash_words(words: pa.Array) -> np.ndarray:
    return arrays.hash_words(words)[0]


def _encode_with_head_vocabulary(texts: pa.Array, head: _HeadVocabulary) -> list:
    """Return the `_ENCODED_SCHEMA` columns, listing words that need a tail lookup in `pending`."""
    words, counts = _split_words(texts)
    head_idx = pc.index_in(words, head.words).fill_null(-1).to_numpy()
    text_idx = arrays.get_parent_indices(counts)
    offsets = arrays.counts_to_offsets(counts + 2)
    positions = np.arange(len(words)) + 2 * text_idx + 1
    symbols = np.full(offsets[-1], END_SYMBOL)
    symbols[positions] = head.symbols[head_idx]

    other_idx = np.flatnonzero(head_idx < 0)
    other_words = words.take(other_idx)
    other_counts = np.bincount(text_idx[other_idx], minlength=len(texts))
    has_tail = head.tail.slots.any()
    pending_idx = (
        other_idx[head.tail.passes(_hash_words(other_words))]
        if has_tail
        else other_idx[:0]
    )
    fields = [
        pa.array(positions[pending_idx] - offsets[text_idx[pending_idx]]),
        words.take(pending_idx),
    ]
    pending = pa.StructArray.from_arrays(fields, ["position", "word"])
    return [
        arrays.to_binary_array(
            grams.pack_symbols(symbols, head.width).flatten(), offsets * head.width
        ),
        arrays.to_list_array(
            pending, np.bincount(text_idx[pending_idx], minlength=len(texts))
        ),
        counts + 1,
        np.bincount(text_idx, head.log_probabilities[head_idx], len(texts))
        + head.end_log_probability,
        other_counts,
        arrays.to_list_array(other_words, other_counts),
    ]
