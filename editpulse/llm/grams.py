"""N-gram extraction and counting over a DataFrame of symbol sequences.

Sequences and n-grams are binary values with `width` big-endian bytes per symbol. N-grams are always
compared by these bytes; hashes are used only for bucketing and membership filters (`Sieve`).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, unhex

from editpulse.llm import arrays
from editpulse.llm.lookups import Sieve
from editpulse.llm.tasks import Columns, map_batches, map_groups
from editpulse.session import get_shuffle_partitions

_SYMBOLS_PER_STEP = 1 << 20
_SYMBOLS_PER_BUCKET = 1 << 20

# Hashing makes many passes over its arrays, so blocks are sized to fit in the CPU cache.
_GRAMS_PER_BLOCK = 1 << 14

# Fixed-length n-grams encoded as integers, with one array per 8-byte word.
Keys = list[np.ndarray]


def pack_symbols(symbols: np.ndarray, width: int) -> np.ndarray:
    """Encode each symbol as a row of `width` big-endian bytes."""
    return symbols.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]


def symbol_to_gram(symbol: Column, width: int) -> Column:
    """Encode a symbol as a binary unigram."""
    return unhex(lpad(F.hex(symbol), 2 * width, "0"))


def hashes_of(grams: pa.Array) -> np.ndarray:
    """Return the hash of each n-gram. The n-grams may differ in length."""
    data, offsets = arrays.get_bytes_and_offsets(grams)
    sizes = np.diff(offsets)
    hashes = np.zeros(len(grams), np.uint64)
    for size in np.unique(sizes).tolist():
        keys = _read_gram_keys(
            _pad_buffer(data, size), 1, offsets[:-1][sizes == size], size
        )
        hashes[sizes == size] = _hashed(keys, size)
    return hashes


def get_bucket_count(spark: SparkSession, total: int) -> int:
    """Return a bucket count for `total` n-grams such that each bucket fits in a task's memory."""
    return max(total // _SYMBOLS_PER_BUCKET, 8 * get_shuffle_partitions(spark))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket id that is non-decreasing in the hash's upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class BucketedGrams:
    """Pre-aggregated fixed-length n-grams, packed into one binary value per bucket."""

    buckets: np.ndarray
    grams: pa.Array
    offsets: np.ndarray
    """The index of each bucket's first n-gram, followed by the total number of n-grams."""
    counts: np.ndarray
    positions: np.ndarray
    """Occurrence positions grouped by n-gram, with group sizes given by `counts`."""


@dataclass(frozen=True)
class Sequences:
    """Sequences concatenated in a padded buffer. Positions, offsets and lengths are in symbols."""

    data: np.ndarray
    width: int
    offsets: np.ndarray

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the positions with at least `length` symbols left in their sequence."""
        fits = np.ones(self.offsets[-1], bool)
        for remaining in range(1, length):
            fits[self.offsets[self.offsets >= remaining] - remaining] = False
        return fits

    def keys(self, positions: np.ndarray | slice, length: int) -> Keys:
        """Return the integer keys of the n-grams that start at `positions`."""
        return _read_gram_keys(self.data, self.width, positions, length * self.width)

    def hashes(self, positions: np.ndarray | slice, length: int) -> np.ndarray:
        """Return the hashes of the n-grams that start at `positions`."""
        return _hashed(self.keys(positions, length), length * self.width)

    def passing(self, gram_filter: Sieve, length: int) -> np.ndarray:
        """Return a mask of the start positions of n-grams that pass `gram_filter`."""
        mask = self.has_room(length)
        for block in stretches(len(mask)):
            mask[block] &= gram_filter.passes(self.hashes(block, length))
        return mask

    def parcels(
        self, positions: np.ndarray, length: int, num_buckets: int
    ) -> BucketedGrams:
        """Sort and bucket the n-grams at `positions` by hash, merging adjacent duplicates.

        Hash collisions can split an n-gram across several entries, whose counts sum to its total.
        """
        low_mask = np.uint64(0xFFFFFFFF)
        size = length * self.width
        sort_keys = positions.astype(np.uint64)
        for block in stretches(len(positions)):
            sort_keys[block] |= self.hashes(positions[block], length) & ~low_mask
        sort_keys.sort()
        positions = (sort_keys & low_mask).view(np.int64)
        is_first = np.zeros(len(positions), bool)
        is_first[:1] = True
        for block in stretches(len(positions) - 1):
            for word in self.keys(positions[block.start : block.stop + 1], length):
                is_first[1:][block] |= word[1:] != word[:-1]
        run_starts = np.flatnonzero(is_first)
        bucket_sizes = np.bincount(assign_buckets(sort_keys[run_starts], num_buckets))
        offsets = arrays.counts_to_offsets(bucket_sizes[bucket_sizes > 0])
        windows = np.ndarray(
            self.offsets[-1], f"V{size}", self.data, strides=self.width
        )
        grams = arrays.to_binary_array(
            windows[positions[run_starts]].view(np.uint8), offsets * size
        )
        counts = np.diff(run_starts, append=len(positions))
        return BucketedGrams(
            np.flatnonzero(bucket_sizes), grams, offsets, counts, positions
        )


@dataclass(frozen=True)
class GramIndex:
    """A read-only hash table mapping n-grams of `size` bytes to `values`."""

    size: int
    offsets: np.ndarray
    keys: Keys
    values: np.ndarray

    @classmethod
    def of(cls, grams: pa.Array, values: np.ndarray, size: int) -> "GramIndex":
        """Build an index of the entries in `grams` that are exactly `size` bytes long."""
        data, offsets = arrays.get_bytes_and_offsets(grams)
        selected = np.flatnonzero(np.diff(offsets) == size)
        keys = _read_gram_keys(_pad_buffer(data, size), 1, offsets[selected], size)
        num_buckets = 2 * len(selected) + 1
        buckets = assign_buckets(_hashed(keys, size), num_buckets)
        order = np.argsort(buckets)
        starts = arrays.counts_to_offsets(
            np.bincount(buckets, minlength=num_buckets)
        ).astype(np.int32)
        return cls(
            size, starts, [word[order] for word in keys], values[selected[order]]
        )

    def places(self, keys: Keys) -> np.ndarray:
        """Return each n-gram's index into `values`, or -1 if it is not found."""
        buckets = assign_buckets(_hashed(keys, self.size), len(self.offsets) - 1)
        start = self.offsets[buckets]
        end = self.offsets[buckets + 1]
        indices = np.full(len(buckets), -1)
        pending = np.flatnonzero(start < end)
        probe_idx = start[pending].astype(np.int64)
        while len(pending):
            is_mismatch = np.zeros(len(pending), bool)
            for stored_word, query_word in zip(self.keys, keys):
                is_mismatch |= stored_word[probe_idx] != query_word[pending]
            indices[pending] = np.where(is_mismatch, -1, probe_idx)
            unresolved = np.flatnonzero(is_mismatch & (probe_idx + 1 < end[pending]))
            pending = pending[unresolved]
            probe_idx = probe_idx[unresolved] + 1
        return indices


def steps(
    batch: pa.RecordBatch, width: int, max_length: int
) -> Iterator[tuple[pa.RecordBatch, Sequences]]:
    """Split a batch at row boundaries into bounded chunks, each with its `symbols` as `Sequences`.

    The sequences are padded to support reading n-grams of up to `max_length` symbols.
    """
    data, offsets = arrays.get_bytes_and_offsets(batch["symbols"])
    _, start_rows = np.unique(
        offsets[:-1] // (width * _SYMBOLS_PER_STEP), return_index=True
    )
    for start, end in zip(start_rows, [*start_rows[1:], len(batch)]):
        chunk_data = _pad_buffer(
            data[offsets[start] : offsets[end]], max_length * width
        )
        chunk_offsets = (offsets[start : end + 1] - offsets[start]) // width
        yield batch[start:end], Sequences(chunk_data, width, chunk_offsets)


def stretches(count: int) -> Iterator[slice]:
    """Yield slices that split `count` n-grams into cache-sized blocks for hashing."""
    for start in range(0, count, _GRAMS_PER_BLOCK):
        yield slice(start, min(start + _GRAMS_PER_BLOCK, count))


def unpack_grams(packed_grams: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the unpacked n-grams of `size` bytes and each packed value's offset into them."""
    data, offsets = arrays.get_bytes_and_offsets(packed_grams)
    return (
        arrays.to_binary_array(data, np.arange(0, len(data) + 1, size)),
        offsets // size,
    )


def count_grams(
    sequences: DataFrame,
    width: int,
    total: int,
    length: int,
    min_count: int,
    filter_bc: Broadcast,
) -> DataFrame:
    """Return each `gram` of `length` symbols with its `count`, if that is at least `min_count`.

    An n-gram's prefix and suffix occur at least as often as it does, so both must pass
    `filter_bc`, a broadcast `Sieve` of the frequent (n-1)-grams. Partial counts are packed by
    bucket for the shuffle, and the number of buckets grows with `total`, the number of symbols
    in all sequences.
    """
    num_buckets = get_bucket_count(sequences.sparkSession, total)

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for _, chunk in steps(batch, width, length):
            mask = chunk.passing(filter_bc.value, length - 1)
            positions = np.flatnonzero(
                chunk.has_room(length)[:-1] & mask[:-1] & mask[1:]
            )
            bucketed = chunk.parcels(positions, length, num_buckets)
            counts = arrays.to_binary_array(
                bucketed.counts.astype(np.uint32), bucketed.offsets * 4
            )
            yield bucketed.buckets, bucketed.grams, counts

    def merge_counts(batch: pa.RecordBatch) -> Columns:
        encoded = unpack_grams(batch["grams"], length * width)[0].dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        partial_counts = (
            arrays.get_bytes_and_offsets(batch["counts"])[0]
            .view(np.uint32)
            .astype(np.int64)
        )
        np.add.at(counts, encoded.indices.to_numpy(), partial_counts)
        return (
            encoded.dictionary.filter(counts >= min_count),
            counts[counts >= min_count],
        )

    packed_counts = map_batches(
        sequences, count_batch, "bucket long, grams binary, counts binary"
    )
    return map_groups(
        packed_counts, ["bucket"], merge_counts, "gram binary, count long"
    )


def _pad_buffer(data: np.ndarray, size: int) -> np.ndarray:
    """Zero-pad `data` so an n-gram of `size` bytes can be read as 8-byte words at any offset."""
    return np.concatenate([data, np.zeros(size + 8, np.uint8)])


def _read_gram_keys(
    padded: np.ndarray, stride: int, positions: np.ndarray | slice, size: int
) -> Keys:
    keys = []
    for offset in range(0, size, 8):
        count = (len(padded) - offset - 8) // stride + 1
        words = np.ndarray(count, "<u8", padded, offset, strides=stride)
        byte_mask = np.uint64((1 << 8 * min(size - offset, 8)) - 1)
        keys.append(words[positions] & byte_mask)
    return keys


def _hashed(keys: Keys, size: int) -> np.ndarray:
    hashes = np.full(len(keys[0]), size, np.uint64)
    for word in keys:
        hashes = arrays.mix64(hashes * arrays.GOLDEN_RATIO_64 + word)
    return hashes
