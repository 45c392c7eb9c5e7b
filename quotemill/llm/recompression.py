"""Recompression (Jez, 2015) of word sequences, used to compute window anchors and content hashes.

Each round first replaces every run of the same symbol with a new symbol (block compression). It
then partitions the symbols into a left and a right class, and merges every adjacent left-right pair
(pair compression). A new symbol is identified by a hash of its children, and its class depends only
on that hash and the round. Hashes are therefore consistent across tasks without a shared dictionary.

Identical passages produce identical symbols except near their boundaries, where the surrounding
words matter. Each symbol therefore tracks its support: the range of words that determined it.
Wherever those words occur, the same symbol forms with the same support. A window's anchor is the
longest symbol whose support lies inside the window, so identical windows always share an anchor.

The highest-level symbols whose support lies inside a window cover it completely, usually with about
a dozen symbols. Two windows are equal if and only if these symbols and their positions match, so
the window's content hash is a position-weighted sum over them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotemill.llm import arrays

# Results are exact for any fixed number of rounds. More rounds would only find a few longer anchors.
ROUNDS = 24
_WINDOWS_PER_BLOCK = 1 << 17
_RUN_TAG = np.uint64(1 << 63)
_POSITION_HASH_BASE = int(arrays.GOLDEN_GAMMA)


class Symbols(NamedTuple):
    """Symbols in text order. Each has a hash (`name`), `length` words and support [`left`, `right`)."""

    name: np.ndarray
    start: np.ndarray
    length: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def take(self, index: np.ndarray) -> "Symbols":
        return Symbols(*(column[index] for column in self))


def parse_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor (row 0) and content hash (row 1) of each sliding window of `width` words.

    An anchor stores its symbol's length in the top byte and its hash in the remaining bits.
    """
    starts = range(0, max(len(words) - width + 1, 1), _WINDOWS_PER_BLOCK)
    blocks = (words[start : start + _WINDOWS_PER_BLOCK + width - 1] for start in starts)
    return np.concatenate([_parse_block(block, width) for block in blocks], axis=1)


def _parse_block(words: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(words) - width + 1, 0)
    # Sparse table: row k holds the best anchor valid for all 2 ** k windows from each position on.
    best = np.zeros((width.bit_length(), n_windows), np.uint64)
    # Symbols are weighted by position. Each window's hash starts as the weighted sum of its words.
    weights = _powers(_POSITION_HASH_BASE, len(words))
    word_sums = _prefix_sums(words * weights)
    hash_diffs = np.zeros(n_windows + 1, np.uint64)
    for symbols, delta in new_symbols(words, weights):
        first = np.maximum(symbols.right - width, 0)
        stop = np.minimum(symbols.left + 1, n_windows)
        valid = np.flatnonzero(first < stop)
        first, stop = first[valid], stop[valid]
        np.add.at(hash_diffs, first, delta[valid])
        np.subtract.at(hash_diffs, stop, delta[valid])
        length = np.minimum(symbols.length[valid], 127).astype(np.uint64)
        rank = length << 56 | symbols.name[valid] >> 8
        level = np.frexp(stop - first)[1].astype(np.int64) - 1
        np.maximum.at(best.reshape(-1), level * n_windows + first, rank)
        np.maximum.at(best.reshape(-1), level * n_windows + stop - (1 << level), rank)
    for level in range(len(best) - 1, 0, -1):
        half, lower = 1 << level - 1, best[level - 1]
        np.maximum(lower, best[level], out=lower)
        np.maximum(lower[half:], best[level, :-half], out=lower[half:])
    # A window inside one long run contains no new symbol's support, so its first word is the anchor.
    anchors = np.where(best[0] > 0, best[0], words[:n_windows] >> 8)
    sums = word_sums[width:] - word_sums[:n_windows] + np.cumsum(hash_diffs[:-1])
    return np.array(
        [anchors, sums * _powers(pow(_POSITION_HASH_BASE, -1, 1 << 64), n_windows)]
    )


def new_symbols(
    words: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Yield each step's new symbols and the hash delta from substituting each for its children."""
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, start, np.ones_like(start), start, start + 1)
    terms = words * weights
    for step in range(2 * ROUNDS):
        if len(symbols.name) < 2:
            return
        if step % 2:
            symbols, bounds = _merge_pairs(symbols, step // 2, len(words))
        else:
            symbols, bounds = _merge_runs(symbols, words)
        terms = np.diff(_prefix_sums(terms)[bounds])
        new_indices = np.flatnonzero(np.diff(bounds) > 1)
        parents = symbols.take(new_indices)
        child_sums = terms[new_indices]
        terms[new_indices] = parents.name * weights[parents.start]
        yield parents, terms[new_indices] - child_sums


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])


def _merge_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    hashes, start, length, left, right = symbols
    # A run ends where the adjacent symbol differs. That symbol's nearest word is usually enough to
    # establish this; otherwise its entire support is needed.
    end = start + length
    first_word = words[start]
    last_word = words[end - 1]
    outer_left = np.minimum(left, start - 1)
    outer_right = np.maximum(right, end + 1)
    matches = np.flatnonzero(first_word[1:] == first_word[:-1])
    outer_right[matches] = np.maximum(right[matches], right[matches + 1])
    matches = np.flatnonzero(last_word[1:] == last_word[:-1])
    outer_left[matches + 1] = np.minimum(left[matches], left[matches + 1])

    bounds = arrays.run_bounds(hashes)
    first, last = bounds[:-1], bounds[1:] - 1
    new_indices = np.flatnonzero(last > first)
    merged = _merge_ranges(
        Symbols(hashes, start, length, outer_left, outer_right),
        first,
        last,
        new_indices,
    )
    repeats = (last - first)[new_indices].astype(np.uint64)
    merged.name[new_indices] = arrays.combine_hashes(
        merged.name[new_indices], repeats | _RUN_TAG
    )
    return merged, bounds


def _merge_pairs(
    symbols: Symbols, round_index: int, n_words: int
) -> tuple[Symbols, np.ndarray]:
    hashes, start, length, left, right = symbols
    is_left = (hashes & np.uint64(1 << round_index)).astype(bool)
    # A left symbol depends only on the next symbol, and a right symbol only on the previous one.
    prev_left = np.concatenate([np.int32([-1]), left[:-1]])
    next_right = np.concatenate([right[1:], np.int32([n_words + 1])])
    outer_left = np.where(is_left, left, np.minimum(left, prev_left))
    outer_right = np.where(is_left, np.maximum(right, next_right), right)

    bounds = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    first, last = bounds[:-1], bounds[1:] - 1
    new_indices = np.flatnonzero(last > first)
    merged = _merge_ranges(
        Symbols(hashes, start, length, outer_left, outer_right),
        first,
        last,
        new_indices,
    )
    merged.name[new_indices] = arrays.combine_hashes(
        merged.name[new_indices], hashes[last[new_indices]]
    )
    return merged, bounds


def _merge_ranges(
    symbols: Symbols, first: np.ndarray, last: np.ndarray, new_indices: np.ndarray
) -> Symbols:
    """Merge each range from `first` to `last` into one symbol that keeps its first child's hash."""
    merged = symbols.take(first)
    last_child = last[new_indices]
    merged.length[new_indices] = (
        symbols.start[last_child]
        + symbols.length[last_child]
        - merged.start[new_indices]
    )
    merged.right[new_indices] = symbols.right[last_child]
    return merged
