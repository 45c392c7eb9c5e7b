"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys.

Each key hashes to one cell in each of three consecutive segments of a byte array. The array is
filled so that those three cells XOR to the key's fingerprint. The filter uses about nine bits per
key, has no false negatives, and has a false positive rate of 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from quotemill.llm import arrays

_ARITY = 3
_MAX_SEGMENT_BITS = 18


class FuseFilter(NamedTuple):
    """`cells` holds segments of `2 ** segment_bits` bytes. `seed` selects the hash function."""

    seed: int
    segment_bits: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys` (duplicates allowed), trying seeds until peeling succeeds."""
        keys = np.unique(keys)
        segment_bits, n_cells = _compute_dimensions(len(keys))
        for seed in count():
            empty_filter = cls(seed, segment_bits, bytes(n_cells))
            cell_indices, fingerprints = empty_filter._locate(keys)
            if (rounds := _peel(cell_indices, n_cells)) is not None:
                break
        cells = np.zeros(n_cells, np.uint8)
        for peeled, singletons in reversed(rounds):
            cells[singletons] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[cell_indices[:, peeled]]
            )
        return empty_filter._replace(cells=cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[cell_indices])
            == fingerprints
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape (3, n_keys), and their fingerprints."""
        hashes = arrays.combine_hashes(keys.view(np.uint64), np.array([self.seed + 1]))
        n_first_segments = (len(self.cells) >> self.segment_bits) - _ARITY + 1
        first_segment = (hashes >> 32) * n_first_segments >> 32
        hash_index = np.arange(_ARITY, dtype=np.uint64)[:, None]
        offsets = (arrays.mix64(hashes) >> hash_index * _MAX_SEGMENT_BITS) & (
            1 << self.segment_bits
        ) - 1
        cell_indices = (first_segment + hash_index) << self.segment_bits | offsets
        return cell_indices.view(np.int64), hashes.astype(np.uint8)


def _compute_dimensions(n_keys: int) -> tuple[int, int]:
    """Return log2 of the segment length and the cell count, using the paper's empirical formulas."""
    n_keys = max(n_keys, 2)
    segment_bits = min(int(math.log(n_keys, 3.33) + 2.25), _MAX_SEGMENT_BITS)
    cells_per_key = max(1.125, 0.875 + 0.25 * math.log(10**6, n_keys))
    n_segments = max(math.ceil(n_keys * cells_per_key / (1 << segment_bits)), _ARITY)
    return segment_bits, n_segments << segment_bits


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Iteratively remove keys that map to a singleton cell. Return None if any keys remain.

    Each returned round holds its key indices and their singleton cells. Each cell tracks the sum of
    its keys' indices, which identifies the key once only one is left.
    """
    n_keys = cell_indices.shape[1]
    key_counts = np.bincount(cell_indices.ravel(), minlength=n_cells)
    index_sums = np.zeros(n_cells, np.int64)
    np.add.at(index_sums, cell_indices.ravel(), np.tile(np.arange(n_keys), _ARITY))
    rounds = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        peeled, first_indices = np.unique(index_sums[singletons], return_index=True)
        rounds.append((peeled, singletons[first_indices]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(index_sums, affected_cells, np.tile(peeled, _ARITY))
        singletons = affected_cells[key_counts[affected_cells] == 1]
    return None if key_counts.any() else rounds
