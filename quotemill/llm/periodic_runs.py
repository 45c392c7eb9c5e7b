"""Detect and collapse periodic runs of words, such as those produced by looping text generators.

In a run of period q, `length - q` consecutive words each equal the word q positions later. Probes
with that spacing therefore hit every run. Since a run spans several periods, the number of probes
across all periods for n words is a harmonic sum, O(n log n). Each probe is extended in both
directions using a longest common extension (LCE) index from `difference_cover`. Texts are
processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.difference_cover import LceIndex
from quotemill.llm.documents import doc_id, prepare_for_corpus, text_bytes

# Approximate probe batch size. Batching keeps memory linear in text length instead of O(n log n).
PROBES_PER_STEP = 1 << 18
_FINDINGS_SCHEMA = (
    "n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped long, collapsed binary"
)


def find_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Return `doc_id`, `n_words`, all `runs`, and `text` with `n_dropped` repeated words removed.

    Words are split on ASCII whitespace, compared bytewise and indexed from 0. A run has a `start`,
    a `length` and its smallest `period`. It spans at least `min_length` words and `min_repeats`
    periods, and cannot be extended in either direction. Runs may overlap or nest, and are sorted
    by start, then period.

    A word and its preceding whitespace are dropped if the word falls in any run after that run's
    first period. Texts without runs, including null and empty texts, are returned unchanged. Every
    text is searched in full for all periods, regardless of its length.
    """
    runs_df = _with_runs(docs, min_length, min_repeats)
    return runs_df.select("doc_id", "n_words", "runs", "n_dropped", "text")


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return the documents with `text` replaced by the collapsed text from `find_runs`."""
    runs_df = _with_runs(docs, min_length, min_repeats)
    return runs_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_runs(docs: DataFrame, min_length: int, min_repeats: int) -> DataFrame:
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    prepare_for_corpus(docs.sparkSession)

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def search_batch(texts: pa.Array) -> pa.Array:
        parts = [
            _search(texts[rows], min_length, min_repeats)
            for rows in arrays.slice_by_bytes(texts)
        ]
        return pa.concat_arrays(parts)

    collapsed_text = F.when(F.col("n_dropped") > 0, F.col("collapsed").cast("string"))
    return (
        docs.select(
            doc_id(),
            F.struct("*").alias("row"),
            search_batch(text_bytes()).alias("found"),
        )
        .select("doc_id", "row", "found.*")
        .withColumn("text", collapsed_text.otherwise(F.col("row.text").cast("string")))
    )


def _search(texts: pa.Array, min_length: int, min_repeats: int) -> pa.StructArray:
    """Find runs in the concatenated texts. A unique sentinel at each boundary stops extensions."""
    words = arrays.split_words(texts)
    codes, vocabulary = words.encoded()
    boundary_ids = np.arange(len(words.bounds))
    symbols = np.insert(codes, words.bounds, len(vocabulary) + boundary_ids)
    doc_starts = (words.bounds + boundary_ids + 1)[:-1]
    n_words = np.diff(words.bounds)
    start, length, period = _detect_runs(
        symbols, _iter_probes(doc_starts, n_words, min_length, min_repeats)
    )

    doc = np.searchsorted(doc_starts, start, "right") - 1
    start = start - doc_starts[doc]
    first_word = words.bounds[doc] + start
    drop_mask = arrays.coverage_mask(
        first_word + period, first_word + length, len(codes)
    )
    n_dropped = arrays.group_sums(drop_mask.astype(np.int64), words.bounds)
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    columns = {
        "n_words": n_words,
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(doc, boundary_ids).astype(np.int32), runs
        ),
        "n_dropped": n_dropped,
        "collapsed": _collapse_texts(
            texts, words, np.flatnonzero(drop_mask), n_dropped
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _iter_probes(
    doc_starts: np.ndarray, n_words: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of probe positions, periods and spacings, with one grid per text and period."""
    n_periods = np.where(n_words >= min_length, n_words // min_repeats, 0)
    period = arrays.concat_ranges(np.ones_like(n_periods), n_periods)
    spacing = np.maximum(min_length, min_repeats * period) - period
    n_probes = (n_words.repeat(n_periods) - period) // spacing
    grid_offsets = doc_starts.repeat(n_periods) - 1
    for grids in arrays.slice_by_size(n_probes, PROBES_PER_STEP):
        n = n_probes[grids]
        probe_spacing = spacing[grids].repeat(n)
        pos = grid_offsets[grids].repeat(n) + probe_spacing * arrays.concat_ranges(
            np.ones_like(n), n
        )
        yield pos, period[grids].repeat(n), probe_spacing


def _detect_runs(
    symbols: np.ndarray, probes: Iterator[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Return the runs hit by the probes as a sorted (3, n_runs) array of start, length, period."""
    forward_lce = LceIndex(symbols)
    backward_lce = LceIndex(symbols[::-1])
    size = len(symbols)
    run_batches = [np.zeros((3, 0), np.int64)]
    for pos, period, spacing in probes:
        hits = np.flatnonzero(symbols[pos] == symbols[pos + period])
        left_length = backward_lce.length(
            size - pos[hits], size - pos[hits] - period[hits]
        )
        # Report each run only from the first probe inside it.
        is_first = left_length < spacing[hits]
        hits = hits[is_first]
        left_length = left_length[is_first]
        pos, period = pos[hits], period[hits]
        match_length = left_length + forward_lce.length(pos, pos + period)
        run_batches.append(
            np.array([pos - left_length, match_length + period, period])[
                :, match_length >= spacing[hits]
            ]
        )

    # Multiples of a run's period yield the same span, so deduplicate and keep the smallest period.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, arrays.run_bounds(runs[0], runs[1])[:-1]]
    return np.ascontiguousarray(runs[:, np.lexsort((runs[2], runs[0]))])


def _collapse_texts(
    texts: pa.Array,
    words: arrays.Words,
    drop_indices: np.ndarray,
    n_dropped: np.ndarray,
) -> pa.Array:
    """Remove the dropped words from each text. Unchanged texts are left empty to avoid a copy."""
    sizes = np.diff(arrays.flatten_binary(texts)[1])
    drop_starts = words.ends[drop_indices - 1]
    drop_ends = words.ends[drop_indices]
    keep_mask = (n_dropped > 0).repeat(sizes) & ~arrays.coverage_mask(
        drop_starts, drop_ends, len(words.data)
    )
    new_sizes = sizes - arrays.group_sums(
        drop_ends - drop_starts, arrays.lengths_to_bounds(n_dropped)
    )
    return arrays.to_binary_column(
        words.data[keep_mask], arrays.lengths_to_bounds(new_sizes * (n_dropped > 0))
    )
