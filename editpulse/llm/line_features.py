"""Language-agnostic line features: character classes, word statistics and repetition."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editpulse.llm import arrays

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _CONTINUATION = _KINDS = range(7)

# Punctuation common in prose. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?!'\"()-‘’“”«»–—…¿¡。、，？！"


class LineFeatures(NamedTuple):
    """Flattened per-line features and lengths for a batch of texts, with line counts per text."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features for each non-blank line. An entirely blank text uses its first line."""
    lines, counts = _split_lines(texts)
    data, offsets = arrays.get_bytes_and_offsets(lines)
    char_classes = _classify_characters(data)
    bin_idx = (
        np.repeat(np.arange(len(lines)) * len(_KINDS), np.diff(offsets)) + char_classes
    )
    class_counts = np.bincount(bin_idx, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    lengths = class_counts[:, :_CONTINUATION].sum(axis=1)
    class_fractions = class_counts[:, :_CONTINUATION] / np.maximum(lengths, 1)[:, None]

    words, word_counts = arrays.hash_words(lines)
    word_to_line = arrays.get_parent_indices(word_counts)
    line_to_text = arrays.get_parent_indices(counts)
    trigrams, trigram_counts = arrays.hash_shingles(words, word_counts, 3)
    trigram_to_line = arrays.get_parent_indices(trigram_counts)

    def compute_word_fraction(selection: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[selection], minlength=len(lines)) / np.maximum(
            word_counts, 1
        )

    consecutive_repeats = np.flatnonzero(
        (np.diff(words) == 0) & (np.diff(word_to_line) == 0)
    )
    is_duplicate_trigram = _is_duplicate(trigrams, line_to_text[trigram_to_line])
    features = [
        *class_fractions.T,
        *np.sqrt(class_fractions[:, [_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL]]).T,
        np.log1p(lengths),
        np.log1p((lengths - class_counts[:, _SPACE]) / np.maximum(word_counts, 1)),
        compute_word_fraction(consecutive_repeats),
        compute_word_fraction(_is_duplicate(words, word_to_line)),
        np.bincount(trigram_to_line[is_duplicate_trigram], minlength=len(lines))
        / trigram_counts,
    ]
    return LineFeatures(np.column_stack(features).astype(np.float32), lengths, counts)


def add_neighbour_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Append feature deltas for the previous and next lines, plus a bias term.

    At the start or end of a text, the delta for the missing neighbour is zero.
    """
    text_idx, position = arrays.get_explode_indices(counts)
    line_idx = np.arange(len(features))
    before = features[line_idx - (position > 0)]
    after = features[line_idx + (position < counts[text_idx] - 1)]
    return np.hstack(
        [features, before - features, after - features, np.ones((len(line_idx), 1))]
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    text_idx, position = arrays.get_explode_indices(split.value_lengths().to_numpy())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    counts = np.bincount(text_idx[is_non_blank], minlength=len(texts))
    return lines.filter(
        is_non_blank | ((counts[text_idx] == 0) & (position == 0))
    ), np.maximum(counts, 1)


def _is_duplicate(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of hashes that occurred earlier in the same group."""
    first_seen_order = (
        pa.array(arrays.hash_combine(hashes, group_ids)).dictionary_encode().indices
    )
    return np.diff(np.maximum.accumulate(first_seen_order.to_numpy()), prepend=-1) == 0


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte by the character it starts. Four-byte characters are symbols."""
    class_table = _build_bmp_class_table()
    char_classes = np.concatenate(
        [class_table[:0x80], [_CONTINUATION] * 0x40, [_SYMBOL] * 0x40]
    )
    char_classes = char_classes.astype(np.uint8)[data]
    lead_idx = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    first, second, third = (
        data.take(lead_idx + i, mode="clip").astype(int) for i in range(3)
    )
    two_bytes = (first & 0x1F) << 6 | second & 0x3F
    char_classes[lead_idx] = class_table[
        np.where(first < 0xE0, two_bytes, two_bytes << 6 | third & 0x3F)
    ]
    return char_classes


@cache
def _build_bmp_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in _PROSE_PUNCTUATION:
            return _PUNCTUATION
        if character.isupper():
            return _UPPER
        category = unicodedata.category(character)[0]
        return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category, _SYMBOL)

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )
