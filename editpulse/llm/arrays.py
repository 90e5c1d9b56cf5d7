"""Vectorised helpers shared by tasks: ragged arrays, hashing and word splitting."""

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine hashes element-wise with small non-negative integers to produce new hashes."""
    return mix64(hashes + (values.astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's parent list index, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def get_explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, given the list lengths."""
    parent_idx = get_parent_indices(counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - counts_to_offsets(counts)[parent_idx],
    )


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the list lengths in `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of `texts` and their offsets into it."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and `offsets` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word and the word count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts

    # Read each word in 8-byte blocks and sum the block hashes.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    block_counts = (lengths + 7) >> 3
    word_idx, block_idx = get_explode_indices(block_counts)
    masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    block_hashes = hash_combine(
        uint64_view[starts[word_idx] + 8 * block_idx] & masks, block_idx
    )
    hashes = np.diff(
        np.cumsum(block_hashes)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
    )
    return hash_combine(hashes, lengths), np.diff(np.searchsorted(starts, offsets))


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per shingle of `width` consecutive words and the shingle count per text.

    A shorter text, including an empty one, is zero-padded to a single shingle.
    """
    padded_counts = np.maximum(word_counts, width)
    ends = np.cumsum(word_counts)
    padded = np.insert(word_hashes, np.repeat(ends, padded_counts - word_counts), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + len(window_hashes)]
    shingle_counts = padded_counts - width + 1
    text_idx = get_parent_indices(shingle_counts)
    return (
        mix64(window_hashes[np.arange(len(text_idx)) + text_idx * (width - 1)]),
        shingle_counts,
    )
