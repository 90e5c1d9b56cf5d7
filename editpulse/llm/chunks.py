"""Split texts into chunks that tokenise independently, and cache each chunk's token ids."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editpulse.llm.arrays import to_binary_array, get_bytes_and_offsets


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())

# Bytes that begin a character which is neither whitespace nor the start of a special token:
# ASCII letters and digits, and the UTF-8 lead bytes not used by any whitespace character.
_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_IS_WORD_START = _IS_LETTER | _build_byte_mask(string.digits.encode() + _LEAD_BYTES)


def split_into_chunks(
    texts: pa.Array, never_before: str
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunks of all texts, and each text's offset into it.

    A chunk starts at the space or newline before a word, and at ASCII punctuation that follows a
    letter, unless the punctuation character is in `never_before`.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[
        space_idx[_IS_WORD_START[data[space_idx + 1]] & ~is_boundary[space_idx + 1]]
    ] = True
    is_punct = _build_byte_mask(string.punctuation.encode()) & ~_build_byte_mask(
        never_before.encode()
    )
    punct_idx = np.flatnonzero(is_punct[data])
    is_boundary[punct_idx[_IS_LETTER[data[punct_idx - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkCache:
    """Caches token ids per chunk in Arrow arrays, so only cache misses are encoded in Python.

    When over `capacity`, it keeps only its older half, since frequent chunks tend to appear first.
    """

    def __init__(self, encode: Callable[[str], list[int]], capacity: int) -> None:
        self._encode, self._capacity = encode, capacity
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, encoding and caching any misses."""
        if len(self._chunks) > self._capacity:
            n_retained = self._capacity // 2
            self._chunks, self._ids = self._chunks[:n_retained], self._ids[:n_retained]
        dict_array = chunks.dictionary_encode()
        # Probing the few distinct chunks with the cache is cheaper than indexing the cache.
        hits = pc.index_in(self._chunks, dict_array.dictionary)
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = dict_array.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._chunks) + np.arange(len(misses))
        encoded = list(map(self._encode, misses.to_numpy(zero_copy_only=False)))
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, self._ids.type)])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return self._ids.take(cache_idx).take(dict_array.indices)
