"""A K^2-treap (Brisaboa et al., 2014) with K = 2, and a top-k search over weighted column sums.

The tree is a quadtree over a sparse grid of weighted points. Each cell stores its maximum-weight
point and passes the rest to its quadrants, so its weight is an upper bound for its subtree. A cell
is encoded as a four-bit child mask, its point's offset within the cell, and its weight delta from
its parent. Cells are stored in level order, so bit ranks replace child pointers.
"""

from typing import NamedTuple

import numpy as np

from quotemill.llm import arrays

# Fraction of a query's open ranges expanded in each search step, highest upper bounds first.
_EXPAND_FRACTION = 0.5


class PackedTreap(NamedTuple):
    """The serialized treap for a grid with side length `2 ** height`."""

    height: int
    level_sizes: list[int]
    drop_bits: list[int]
    quadrants: bytes
    row_offsets: bytes
    column_offsets: bytes
    drops: bytes
    column_bits: int


def pack_treap(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> PackedTreap:
    """Build a packed treap from one or more distinct points. All values must fit in 31 bits."""
    column_bits = int(columns.max()).bit_length()
    height = max(int(rows.max()).bit_length(), column_bits)
    morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(morton_codes)
    morton_codes = morton_codes[order]
    priorities = weights[order] << 32 | order

    points, deltas, quadrants, parents = [], [], [], None
    for shift in range(2 * height, -1, -2):
        if not len(morton_codes):
            break
        bounds = arrays.run_bounds(morton_codes >> shift)
        cells = morton_codes[bounds[:-1]] >> shift
        max_priorities = np.maximum.reduceat(priorities, bounds[:-1])
        level_points = max_priorities & 0xFFFFFFFF
        if points:
            parent = np.searchsorted(parents, cells >> 2)
            quadrants[-1][parent, cells & 3] = True
            deltas.append(weights[points[-1][parent]] - weights[level_points])
        else:
            deltas.append(weights[level_points])
        points.append(level_points)
        quadrants.append(np.zeros((len(cells), 4), bool))
        remaining = priorities != max_priorities.repeat(np.diff(bounds))
        morton_codes = morton_codes[remaining]
        priorities = priorities[remaining]
        parents = cells

    sizes = [len(level_points) for level_points in points]
    delta_bits = [int(d.max()).bit_length() for d in deltas]
    side_bits, points = _side_bits(height, sizes), np.concatenate(points)
    return PackedTreap(
        height,
        sizes,
        delta_bits,
        np.packbits(np.concatenate(quadrants)).tobytes(),
        _pack_bits(rows[points], side_bits),
        _pack_bits(columns[points], np.minimum(side_bits, column_bits)),
        _pack_bits(np.concatenate(deltas), np.repeat(delta_bits, sizes)),
        column_bits,
    )


class _Ranges(NamedTuple):
    """Open column ranges, each with `count` search paths: one per row that may still contribute.

    `start` is a range's offset in the score table, `side` is the side length of its cells, and
    `unseen` is an upper bound on what they can still add to a column's score. Each path has a query
    `term` and a current `cell`.
    """

    start: np.ndarray
    side: np.ndarray
    count: np.ndarray
    unseen: np.ndarray
    term: np.ndarray
    cell: np.ndarray

    def where(self, mask: np.ndarray) -> "_Ranges":
        path_mask = mask.repeat(self.count)
        return _Ranges(
            *(field[mask] for field in self[:4]),
            self.term[path_mask],
            self.cell[path_mask]
        )


class Treap:
    """A treap unpacked for searching."""

    def __init__(self, packed: PackedTreap):
        self.width = 1 << packed.column_bits
        self._side = 1 << packed.height
        sizes = packed.level_sizes
        side_bits = _side_bits(packed.height, packed.level_sizes)
        self.rows = _unpack_bits(packed.row_offsets, side_bits)
        self.columns = _unpack_bits(
            packed.column_offsets, side_bits.clip(max=packed.column_bits)
        )
        self.weights = _unpack_bits(packed.drops, np.repeat(packed.drop_bits, sizes))
        # The nth set bit corresponds to cell n. The root is never a child, so 0 means no child.
        set_bits = np.flatnonzero(
            np.unpackbits(np.frombuffer(packed.quadrants, np.uint8))
        )
        self._children = np.zeros(4 * len(self.rows), np.int32)
        self._children[set_bits] = np.arange(1, len(self.rows))
        level_bounds = arrays.lengths_to_bounds(sizes)
        for start, stop in zip(level_bounds[1:-1], level_bounds[2:]):
            parent, quadrant = np.divmod(set_bits[start - 1 : stop - 1], 4)
            bits = side_bits[start]
            for coords, axis_bit in (
                (self.rows, quadrant >> 1),
                (self.columns, quadrant & 1),
            ):
                coords[start:stop] += (coords[parent] >> bits & ~1 | axis_bit) << bits
            self.weights[start:stop] = self.weights[parent] - self.weights[start:stop]

    def top_columns(
        self,
        rows: np.ndarray,
        term_weights: np.ndarray,
        bounds: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return (query, column, score) arrays for each query's top `k` columns, including ties.

        Query i has the terms `bounds[i]` up to `bounds[i + 1]`, each a row with a multiplier for
        its weights. The search is best-first branch and bound: all of a query's rows descend into a
        column range together, and a range is pruned once its upper bound falls below the kth best
        score so far. Columns scoring below the query's `min_scores` entry, which must be positive,
        are excluded.
        """
        n_queries = len(bounds) - 1
        scores = np.zeros(n_queries * self.width + 1, np.int64)
        score_table = scores[:-1].reshape(n_queries, self.width)
        terms = np.arange(len(rows), dtype=np.int32)
        starts = np.arange(n_queries) * self.width
        sides = np.full(n_queries, self._side)
        ranges = self._open(
            starts, sides, np.diff(bounds), terms, np.zeros_like(terms), term_weights
        )
        while len(ranges.start):
            query = ranges.start // self.width
            upper_bounds = self._best_so_far(scores, ranges) + ranges.unseen
            is_candidate = upper_bounds >= min_scores[query]
            selected = _select_best_ranges(query, upper_bounds, is_candidate, k)
            child_ranges = self._descend(
                ranges.where(selected), rows, term_weights, scores
            )
            ranges = _Ranges(
                *map(
                    np.concatenate,
                    zip(ranges.where(is_candidate & ~selected), *child_ranges),
                )
            )
            if k <= self.width:
                min_scores = np.maximum(
                    min_scores, np.partition(score_table, -k)[:, -k]
                )
        query, column = np.nonzero(score_table >= min_scores[:, None])
        return query, column, score_table[query, column]

    def _open(
        self,
        start: np.ndarray,
        side: np.ndarray,
        count: np.ndarray,
        term: np.ndarray,
        cell: np.ndarray,
        term_weights: np.ndarray,
    ) -> _Ranges:
        """Return the ranges with at least one path, with upper bounds on their remaining scores."""
        start, side, count = (field[count > 0] for field in (start, side, count))
        max_remaining = arrays.group_sums(
            term_weights[term] * self.weights[cell], arrays.lengths_to_bounds(count)
        )
        return _Ranges(start, side, count, max_remaining, term, cell)

    def _descend(
        self,
        ranges: _Ranges,
        rows: np.ndarray,
        term_weights: np.ndarray,
        scores: np.ndarray,
    ) -> list[_Ranges]:
        """Add the current cells' matching points to `scores`, then split each range in half."""
        term = ranges.term
        cell = ranges.cell
        bounds = arrays.lengths_to_bounds(ranges.count)
        row, child_side = rows[term], ranges.side >> 1
        hits = np.flatnonzero(self.rows[cell] == row)
        query_start = (ranges.start & -self.width).repeat(ranges.count)[hits]
        contributions = term_weights[term[hits]] * self.weights[cell[hits]]
        np.add.at(scores, query_start + self.columns[cell[hits]], contributions)

        left_quadrant = 4 * cell.astype(np.int64) + 2 * (
            row & child_side.repeat(ranges.count) > 0
        )
        child_ranges = []
        for is_right in (0, 1):
            child = self._children[left_quadrant + is_right]
            active = np.flatnonzero(child)
            start = ranges.start + is_right * child_side
            count = np.diff(active.searchsorted(bounds))
            child_ranges.append(
                self._open(
                    start, child_side, count, term[active], child[active], term_weights
                )
            )
        return child_ranges

    def _best_so_far(self, scores: np.ndarray, ranges: _Ranges) -> np.ndarray:
        """Return the maximum score in each range. Ranges are disjoint, so one sorted pass suffices."""
        order = np.argsort(ranges.start)
        start = ranges.start[order]
        bounds = np.column_stack(
            [start, start + np.minimum(ranges.side[order], self.width)]
        )
        max_scores = np.empty(len(order), np.int64)
        max_scores[order] = np.maximum.reduceat(scores, bounds.ravel())[::2]
        return max_scores


def _select_best_ranges(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    is_candidate: np.ndarray,
    min_batch_size: int,
) -> np.ndarray:
    """Return a mask of each query's highest-priority ranges, taken in batches for vectorization."""
    queue = np.flatnonzero(is_candidate)
    queue = queue[
        np.argsort(query[queue] - upper_bounds[queue] / (2.0 * upper_bounds.max() + 1))
    ]
    query_offsets = arrays.run_bounds(query[queue])
    lengths = np.diff(query_offsets)
    batch_sizes = np.clip(
        (lengths * _EXPAND_FRACTION).astype(np.int64), min_batch_size, None
    )
    selected = np.zeros(len(query), bool)
    selected[
        queue[
            arrays.concat_ranges(query_offsets[:-1], np.minimum(batch_sizes, lengths))
        ]
    ] = True
    return selected


def _side_bits(height: int, level_sizes: list[int]) -> np.ndarray:
    """Return log2 of each cell's side length."""
    return np.repeat(height - np.arange(len(level_sizes)), level_sizes)


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i of each value to bit 2i."""
    values = values.astype(np.int64)
    for step in (16, 8, 4, 2, 1):
        values = (values | values << step) & (1 << 64) // ((1 << step) + 1)
    return values


def _pack_bits(values: np.ndarray, widths: np.ndarray) -> bytes:
    """Pack the lowest `widths` bits of each value into a contiguous bit stream."""
    bit_offsets = arrays.lengths_to_bounds(widths)
    shifted = (values & (1 << widths) - 1) << (bit_offsets[:-1] & 31)
    words = np.zeros(bit_offsets[-1] // 32 + 2, np.int64)
    np.add.at(words, bit_offsets[:-1] >> 5, shifted)
    words[1:] += words[:-1] >> 32
    return words.astype("<u4").tobytes()


def _unpack_bits(packed: bytes, widths: np.ndarray) -> np.ndarray:
    bit_offsets = arrays.lengths_to_bounds(widths)[:-1]
    words = arrays.uint64_windows(np.frombuffer(packed, np.uint8))[
        bit_offsets >> 3
    ].view(np.int64)
    return words >> (bit_offsets & 7) & (1 << widths) - 1
