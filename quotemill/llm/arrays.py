"""NumPy views of the Arrow batches that Spark passes to a task."""

import string
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are a few dozen times the size of their text, so process text in batches.
BATCH_BYTES = 1 << 20
_ROW_OVERHEAD = 64
_MAX_VECTORISED_WORD_BYTES = 64

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
FOLD_CASE = bytes.maketrans(_UPPER, _LOWER)
FOLD_CASE_AND_PUNCTUATION = bytes.maketrans(
    _UPPER + _PUNCTUATION, _LOWER + b" " * len(_PUNCTUATION)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """A batch of tokenized texts. Text i contains the words in `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, comparing by bytes, and return (indices, dictionary)."""
        word_bytes = to_binary_column(
            self.data[~is_space(self.data)], lengths_to_bounds(self.ends - self.starts)
        )
        dict_array = word_bytes.dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about `limit` bytes of text. An oversized text gets its own slice."""
    return slice_by_size(np.diff(flatten_binary(texts)[1]) + _ROW_OVERHEAD, limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, offset + limit, "right")))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about `limit` bytes of `text`."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds the bytes of `values[bounds[i]:bounds[i + 1]]`."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def make_sparse_batch(schema: str, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a batch for a DDL schema of numeric columns, filling omitted columns with nulls."""
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    nulls = pa.nulls(len(next(iter(columns.values()))))
    fields = (field.split() for field in schema.split(","))
    return pa.record_batch(
        {
            name: pa.array(columns.get(name, nulls)).cast(types[type_name])
            for name, type_name in fields
        }
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: 0x20, or 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace, after translating their bytes with `table` if given."""
    data, offsets = flatten_binary(texts)
    if table:
        data = translate_bytes(data, table)
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each bit affects all others."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    return mix64(first * GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of `data`."""
    windows = uint64_windows(data)
    first_chunk = windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64((lengths + 1).astype(np.uint64) * GOLDEN_GAMMA ^ first_chunk)
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        chunk = windows[starts[active] + offset] & _BYTE_MASKS[np.minimum(remaining, 8)]
        hashes[active] = mix64(hashes[active] ^ chunk)
        active = active[remaining > 8]
    for i in active:
        digest = blake2b(
            data[starts[i] : starts[i] + lengths[i]], digest_size=8
        ).digest()
        hashes[i] = int.from_bytes(digest)
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive group lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, stops, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], group_sums(values[order], bounds)


def distinct_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each group's sorted distinct values, their counts, and the new group bounds."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    runs = run_bounds(values, group_indices(bounds))
    return values[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds)
