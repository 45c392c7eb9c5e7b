"""Longest common extensions from a difference-cover sample (Burkhardt and Kärkkäinen, 2003).

Only suffixes whose position modulo `MODULUS` is in `COVER` are sorted, about a fifth of the total.
Every residue is a difference of two members of the cover, so any two positions reach sampled
positions at a common offset below `MODULUS`. A query compares symbols directly up to that offset.
The remainder is a range minimum query on the longest common prefix (LCP) array between the two
samples' ranks, answered with a sparse table.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm import arrays

# A perfect difference set: each non-zero residue is the difference of exactly one pair.
MODULUS = 31
COVER = (0, 1, 3, 8, 12, 18)

_COVER_INDEX = np.full(MODULUS, -1)
_COVER_INDEX[list(COVER)] = range(len(COVER))
# For each gap, a residue r in the cover such that (r + gap) % MODULUS is also in the cover.
_COVER_OFFSET_BY_GAP = np.array(
    [
        next(residue for residue in COVER if (residue + gap) % MODULUS in COVER)
        for gap in range(MODULUS)
    ]
)


class LceIndex:
    """An LCE index over non-negative 32-bit `symbols`, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.ascontiguousarray(symbols)
        samples = (np.arange(0, len(symbols), MODULUS)[:, None] + COVER).ravel()
        padded = np.concatenate([symbols, np.zeros(MODULUS, symbols.dtype)]).astype(
            ">u4"
        )
        blocks = sliding_window_view(padded, MODULUS)[samples[samples < len(symbols)]]
        *ranks_by_level, self._rank = _prefix_doubling_ranks(blocks)
        order = np.argsort(self._rank)
        self._minima = _build_sparse_table(
            _common_prefix_lengths(blocks, ranks_by_level, order[:-1], order[1:])
        )

    def length(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        sample_offset = (
            _COVER_OFFSET_BY_GAP[(second - first) % MODULUS] - first
        ) % MODULUS
        lengths = np.zeros(len(first), np.int64)
        active = np.flatnonzero(sample_offset)
        for step in range(MODULUS - 1):
            is_match = (
                self._symbols[first[active] + step]
                == self._symbols[second[active] + step]
            )
            active = active[is_match]
            lengths[active] = step + 1
            active = active[sample_offset[active] > step + 1]

        at_sample = np.flatnonzero(lengths == sample_offset)
        first_rank, second_rank = (
            self._rank_at(starts[at_sample] + lengths[at_sample])
            for starts in (first, second)
        )
        low = np.minimum(first_rank, second_rank)
        high = np.maximum(first_rank, second_rank)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lengths[at_sample] += np.minimum(*range_minima)
        return lengths

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        return self._rank[
            samples // MODULUS * len(COVER) + _COVER_INDEX[samples % MODULUS]
        ]


def _prefix_doubling_ranks(blocks: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by their first 1, 2, 4, ... blocks until all ranks are unique.

    The block following sample i's first block starts at sample `i + len(COVER)`.
    """
    ranks_by_level = [
        _compute_ranks(blocks.view(f"S{blocks.itemsize * MODULUS}").ravel())
    ]
    while (rank := ranks_by_level[-1]).max() < len(rank) - 1:
        next_rank = rank[len(COVER) << len(ranks_by_level) - 1 :]
        pairs = rank.astype(np.int64) << 32
        pairs[: len(next_rank)] += next_rank
        ranks_by_level.append(_compute_ranks(pairs))
    return ranks_by_level


def _compute_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = arrays.group_indices(arrays.run_bounds(keys[order]))
    return ranks


def _common_prefix_lengths(
    blocks: np.ndarray,
    ranks_by_level: list[np.ndarray],
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    """Return each sample pair's LCP length, comparing whole blocks by rank, then single symbols."""
    offset = np.zeros(len(first), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        offset[rank[first + offset] == rank[second + offset]] += len(COVER) << level
    mismatches = blocks[first + offset] != blocks[second + offset]
    return offset // len(COVER) * MODULUS + mismatches.argmax(axis=1)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose row k holds the minimum of each full window of 2**k values."""
    table = np.zeros((max(len(values).bit_length(), 1), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
