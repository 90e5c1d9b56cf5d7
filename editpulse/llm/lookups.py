"""Bounded-size lookup structures that let most rows skip a join with an arbitrarily large table.

They only affect which rows go through the join, never the lookup results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count

from editpulse.llm.tasks import Columns, map_batches

_KEYS_PER_SLOT = 2
_MAX_SLOTS = 1 << 22


def split_head_and_tail(df: DataFrame, head_size: int) -> tuple[pa.Table, DataFrame]:
    """Collect up to `head_size` rows with the highest `count`; return the rest as a DataFrame."""
    histogram = df.groupBy("count").agg(count("*").alias("rows")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["rows"].to_numpy()) > head_size
    in_head = col("count") > int(
        histogram["count"].to_numpy()[exceeds_limit].max(initial=0)
    )
    return df.filter(in_head).toArrow(), df.filter(~in_head)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    slots: np.ndarray

    @classmethod
    def of(
        cls, keys: DataFrame, hash_func: Callable[[pa.Array], np.ndarray]
    ) -> "Sieve":
        """Build a Bloom filter from a single-column DataFrame."""
        n_slots = min(keys.count() // _KEYS_PER_SLOT + 1, _MAX_SLOTS)

        def compute_bitmasks(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield _get_slots_and_bits(hash_func(batch.column(0)), n_slots)

        bitmasks = map_batches(keys, compute_bitmasks, "slot long, bits long")
        merged = bitmasks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        slots = np.zeros(n_slots, np.int64)
        slots[merged["slot"].to_numpy()] = merged["bits"].to_numpy()
        return cls(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of hashes whose keys might be in the filter."""
        slot, bits = _get_slots_and_bits(hashes, len(self.slots))
        return self.slots[slot] & bits == bits


def _get_slots_and_bits(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    signed = hashes.view(np.int64)
    bits = 1 << (signed & 63) | 1 << (signed >> 6 & 63) | 1 << (signed >> 12 & 63)
    return (signed >> 32 & 0xFFFFFFFF) * n_slots >> 32, bits
