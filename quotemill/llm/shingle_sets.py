"""Represent documents as sets of word shingles, sorted by ascending frequency.

Counting frequencies requires one entry per shingle of each distinct set. Entries are packed into
one row per batch and shard for the shuffle, at about nine bytes each. A shingle that occurs in only
one set cannot match anything, so it is then dropped and only contributes to the set's `size`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.documents import DOC_KEY, doc_key, text_bytes
from quotemill.session import materialize

ENTRIES_PER_SHARD = 2_000_000
MIN_SHARDS = 32
# A shingle this frequent would skew its shard. The most frequent are broadcast with their counts.
HOT_COUNT = 1000
MAX_HOT_SHINGLES = 1 << 18
_SHINGLE_COUNTS_SCHEMA = (
    "doc_id long, version int, set_id long, size long, shingle long, count long"
)
_PACKED_SCHEMA = (
    "shard long, set_ids binary, sizes binary, lengths binary, shingles binary"
)
_SETS_SCHEMA = "set_id long, size long, oddness double, shared array<long>"


class _Entries(NamedTuple):
    """Parallel arrays with one element per (set, shingle) pair."""

    set_id: np.ndarray
    size: np.ndarray
    shingle: np.ndarray

    def take(self, index: np.ndarray) -> "_Entries":
        return _Entries(*(column[index] for column in self))


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, min_shared_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the distinct sets sharing at least `min_shared_pct` percent.

    The first DataFrame has `DOC_KEY`, `set_id` (null for an empty set) and `size`. The second has
    `set_id`, `size`, `oddness` (the set's mean inverse shingle frequency) and `shared`: the shingles
    that also occur in other sets, encoded so that the rarest sort first.
    """
    texts = docs.select(*doc_key(), text_bytes())
    counts = materialize(
        texts.mapInArrow(
            lambda batches: _count_shingles(batches, width), _SHINGLE_COUNTS_SCHEMA
        )
    )
    doc_sets = counts.where(F.col("size").isNotNull()).select(
        *DOC_KEY, "set_id", "size"
    )
    n_entries = doc_sets.agg(F.sum("size")).first()[0] or 0
    n_shards = max(MIN_SHARDS, n_entries // ENTRIES_PER_SHARD)
    hot_counts = docs.sparkSession.sparkContext.broadcast(_find_hot_shingles(counts))

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _distinct_sets(batches, width):
            yield _pack(
                entries, _salted_shard_keys(entries, hot_counts.value), n_shards
            )

    def encode_shard(shard: pa.Table) -> pa.Table:
        entries = _encode_shared_shingles(_unpack(shard), hot_counts.value)
        return pa.table(_pack(entries, entries.set_id, n_shards))

    def assemble_shard(shard: pa.Table) -> pa.Table:
        return _assemble_sets(_unpack(shard), min_shared_pct)

    sharded = texts.select("text").mapInArrow(shard_entries, _PACKED_SCHEMA)
    encoded = sharded.groupBy("shard").applyInArrow(encode_shard, _PACKED_SCHEMA)
    return doc_sets, materialize(
        encoded.groupBy("shard").applyInArrow(assemble_shard, _SETS_SCHEMA)
    )


def _find_hot_shingles(counts: DataFrame) -> pd.Series:
    """Return counts by hot shingle, excluding the rare batches in which it occurs only once."""
    table = (
        counts.where(F.col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= HOT_COUNT)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return pd.Series(table["count"].to_numpy(), table["shingle"].to_numpy())


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set id, set size and distinct shingles (concatenated in text order)."""
    words = arrays.split_words(texts, arrays.FOLD_CASE)
    n_words = np.diff(words.bounds)
    # Zero-pad non-empty texts shorter than `width` words so that each forms a single shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes = np.insert(words.names(), np.repeat(words.bounds[1:], padding), 0)
    n_windows = np.maximum(n_words + padding - width + 1, 0)
    window_starts = arrays.concat_ranges(
        arrays.lengths_to_bounds(n_words + padding)[:-1], n_windows
    )
    window_hashes = arrays.hash_windows(word_hashes, width)[window_starts].view(
        np.int64
    )
    shingles, _, bounds = arrays.distinct_per_group(
        window_hashes, arrays.lengths_to_bounds(n_windows)
    )
    return arrays.group_sums(shingles, bounds), np.diff(bounds), shingles


def _mark_new_sets(set_ids: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask of the set ids not seen before, adding them to `seen` in place."""
    is_new = np.zeros(len(set_ids), bool)
    for i, set_id in enumerate(set_ids.tolist()):
        is_new[i] = set_id not in seen
        seen.add(set_id)
    return is_new


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and one per shingle that occurs in multiple sets within a batch."""
    seen = set()
    for batch in arrays.split_batches(batches):
        set_ids, sizes, shingles = _build_shingle_sets(batch["text"], width)
        keys = {name: batch[name] for name in DOC_KEY}
        yield arrays.make_sparse_batch(
            _SHINGLE_COUNTS_SCHEMA,
            **keys,
            set_id=pa.array(set_ids, mask=sizes == 0),
            size=sizes,
        )
        shingles = shingles[np.repeat(_mark_new_sets(set_ids, seen), sizes)]
        distinct, counts = np.unique(shingles, return_counts=True)
        yield arrays.make_sparse_batch(
            _SHINGLE_COUNTS_SCHEMA,
            shingle=distinct[counts > 1],
            count=counts[counts > 1],
        )


def _distinct_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[_Entries]:
    """Yield the entries of a task's sets, deduplicated so that each set is emitted once per task."""
    seen = set()
    for batch in arrays.split_batches(batches):
        set_ids, sizes, shingles = _build_shingle_sets(batch["text"], width)
        is_new = _mark_new_sets(set_ids, seen)
        yield _Entries(
            np.repeat(set_ids, sizes * is_new),
            np.repeat(sizes.astype(np.int32), sizes * is_new),
            shingles[np.repeat(is_new, sizes)],
        )


def _salted_shard_keys(entries: _Entries, hot_counts: pd.Series) -> np.ndarray:
    """Return each entry's shard key: its shingle, salted with the set id if the shingle is hot.

    Using the set id alone would cause skew: a set duplicated in every task would send all of its
    hot shingles from every task to a single shard.
    """
    is_hot = hot_counts.index.get_indexer(entries.shingle) >= 0
    return np.where(is_hot, entries.shingle ^ entries.set_id, entries.shingle)


def _encode_shared_shingles(entries: _Entries, hot_counts: pd.Series) -> _Entries:
    """Keep entries whose shingle is in multiple sets, storing log frequency in the hash's top byte."""
    order = np.argsort(entries.shingle)
    counts = np.diff(arrays.run_bounds(entries.shingle[order]))
    is_candidate = hot_counts.index.get_indexer(entries.shingle) >= 0
    is_candidate[order[np.repeat(counts > 1, counts)]] = True
    entries = entries.take(is_candidate)

    # The same set can arrive from multiple tasks, so deduplicate before counting.
    entries = entries.take(np.lexsort((entries.shingle, entries.set_id)))
    entries = entries.take(arrays.run_bounds(entries.set_id, entries.shingle)[:-1])
    distinct, inverse, frequency = np.unique(
        entries.shingle, return_inverse=True, return_counts=True
    )
    global_counts = hot_counts.reindex(distinct, fill_value=0).to_numpy()
    frequency = np.where(global_counts > 0, global_counts, frequency)
    frequency_bucket = np.minimum(np.rint(4 * np.log2(frequency)), 127).astype(np.int64)
    encoded = frequency_bucket << 56 | distinct & (1 << 56) - 1
    return entries._replace(shingle=encoded[inverse]).take(frequency[inverse] > 1)


def _assemble_sets(entries: _Entries, min_shared_pct: int) -> pa.Table:
    entries = entries.take(np.argsort(entries.set_id))
    bounds = arrays.run_bounds(entries.set_id)
    set_ids = entries.set_id[bounds[:-1]]
    sizes = entries.size[bounds[:-1]].astype(np.int64)
    shared, _, bounds = arrays.distinct_per_group(entries.shingle, bounds)
    n_shared = np.diff(bounds)
    inverse_freq_sums = (
        arrays.group_sums(2.0 ** -((shared >> 56) / 4), bounds) + sizes - n_shared
    )
    shared_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), shared)
    table = pa.table(
        {
            "set_id": set_ids,
            "size": sizes,
            "oddness": inverse_freq_sums / sizes,
            "shared": shared_lists,
        }
    )
    return table.filter(100 * n_shared >= min_shared_pct * sizes)


def _pack(entries: _Entries, keys: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pack entries into one row per shard, run-length encoding the set ids and sizes."""
    shard = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    set_id = entries.set_id[order]
    runs = arrays.run_bounds(shard, set_id)
    bounds = arrays.run_bounds(shard)
    run_starts = runs[:-1]
    shard_run_bounds = np.searchsorted(runs, bounds)
    columns = {
        "shard": shard[bounds[:-1]].astype(np.int64),
        "set_ids": arrays.to_binary_column(set_id[run_starts], shard_run_bounds),
        "sizes": arrays.to_binary_column(
            entries.size[order[run_starts]], shard_run_bounds
        ),
        "lengths": arrays.to_binary_column(
            np.diff(runs).astype(np.int32), shard_run_bounds
        ),
        "shingles": arrays.to_binary_column(entries.shingle[order], bounds),
    }
    return pa.record_batch(columns)


def _unpack(packed: pa.Table) -> _Entries:
    def decode_column(name: str, dtype: type) -> np.ndarray:
        return arrays.flatten_binary(packed[name])[0].view(dtype)

    lengths = decode_column("lengths", np.int32)
    return _Entries(
        np.repeat(decode_column("set_ids", np.int64), lengths),
        np.repeat(decode_column("sizes", np.int32), lengths),
        decode_column("shingles", np.int64),
    )
