"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash", 2020).

Each element has a Poisson process of points ("darts") over the weight-rank plane, with a rate of
one per unit area. Darts are derived from hashes, so they are the same for all sets. A dart hits a
set if it lies below its element's weight, and each signature coordinate is the lowest-ranked hit
that hashes to that coordinate. Two sets then match in a coordinate with a probability equal to
their weighted Jaccard similarity. About k ln k darts fill k coordinates, so a set of n elements
takes O(n + k log k) steps instead of O(n k).
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from editpulse.llm.arrays import mix64, hash_combine, get_explode_indices

# Poisson(1) CDF scaled to uint64. A cell whose hash exceeds n of these bounds contains n darts.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(14)]) * 2.0**64
).astype(np.uint64)


def compute_signatures(
    owners: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    sets: int,
    coordinates: int,
) -> np.ndarray:
    """Return weighted MinHash signatures as a `(sets, coordinates)` array of dart ids.

    Element hash `elements[i]` has the positive weight `weights[i]` in set `owners[i]`. An empty
    set gets an all-zero signature.
    """
    total_weights = np.bincount(owners, weights, sets)
    signatures = np.zeros(sets * coordinates, np.uint64)
    target_darts = coordinates * (math.log(coordinates) + 2)
    while len(owners):
        dart_batches = _generate_darts(
            elements, weights, target_darts / total_weights[owners]
        )
        element_idx, darts, ranks = map(np.concatenate, zip(*dart_batches, strict=True))
        slots = owners[element_idx] * coordinates + (
            darts % np.uint64(coordinates)
        ).astype(np.int64)
        min_ranks = np.full(len(signatures), np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        is_min_rank = ranks == min_ranks[slots]
        signatures[slots[is_min_rank]] = darts[is_min_rank]

        has_gaps = np.isinf(min_ranks).reshape(sets, coordinates).any(axis=1)[owners]
        owners = owners[has_gaps]
        elements = elements[has_gaps]
        weights = weights[has_gaps]
        target_darts *= 2
    return signatures.reshape(sets, coordinates)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Generate the darts within each element's weight and rank limit, one region at a time.

    Yields arrays of element indices, dart ids and ranks. Regions double in size along both axes
    and are split into unit-area cells. Only cells that overlap the limits are visited.
    """
    for weight_level, weight_idx in _iter_levels(weights):
        for rank_level, rank_idx in _iter_levels(rank_limits[weight_idx]):
            active = weight_idx[rank_idx]
            cell_height = 2.0 ** (weight_level - rank_level)
            rank_start = 2.0**rank_level - 1
            # Each element's extent within the region, measured in cells.
            height = (weights[active] - (2.0**weight_level - 1)) / cell_height
            width = (rank_limits[active] - rank_start) * cell_height
            num_rows = np.minimum(np.ceil(height), 2.0**rank_level).astype(np.int64)
            num_columns = np.minimum(np.ceil(width), 2.0**weight_level).astype(np.int64)

            parent, cell_idx = get_explode_indices(num_rows * num_columns)
            column, row = np.divmod(cell_idx, num_rows[parent])
            region_hashes = hash_combine(
                elements[active], np.array([weight_level << 16 | rank_level])
            )
            cell_hashes = hash_combine(region_hashes[parent], row << 32 | column)
            dart_cell, dart_idx = get_explode_indices(
                np.searchsorted(_POISSON_BOUNDS, cell_hashes)
            )
            parent = parent[dart_cell]
            darts = hash_combine(cell_hashes[dart_cell], dart_idx)

            y, x = darts.view(np.uint32).reshape(-1, 2).T / 2.0**32
            y, x = y + row[dart_cell], x + column[dart_cell]
            hits = np.flatnonzero((y < height[parent]) & (x < width[parent]))
            yield active[parent[hits]], mix64(darts[hits]), rank_start + x[
                hits
            ] / cell_height


def _iter_levels(extents: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the indices of the extents above its lower bound, 2^level - 1."""
    active = np.arange(len(extents))
    for level in count():
        active = active[extents[active] > 2.0**level - 1]
        if not len(active):
            return
        yield level, active


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per signature and band, salted to keep bands distinct."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    return hash_combine(banded.sum(axis=2), np.arange(num_bands)).view(np.int64)
