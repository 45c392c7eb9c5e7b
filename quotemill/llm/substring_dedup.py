"""Remove passages that already occur in a document with a smaller id.

Recompression assigns each window of words an anchor that depends only on those words. Adjacent
windows usually share an anchor, so Spark shuffles one row per run of such windows instead of one
per word. Only anchors that occur in multiple documents are duplicate candidates. Candidates are
verified by content hash in two steps: identical runs are resolved as a whole, and the remaining
variants of an anchor are compared window by window. Each step aggregates to the minimum id, so even
a passage shared by a third of the corpus never generates document pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.bloom import filter_possible_matches
from quotemill.llm.documents import (
    DOC_KEY,
    doc_key,
    to_keyed_rows,
    prepare_for_corpus,
    text_bytes,
    join_findings,
)
from quotemill.llm.recompression import parse_windows
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.session import delete_materialized, materialize

# A run of `count` windows starting at word `first` with the same `anchor`; `content` is its hash.
_ANCHOR_RUNS_SCHEMA = (
    "doc_id long, version int, anchor long, content long, first int, count int"
)
# One row per document, listing the windows that must be compared individually.
_WINDOWS_SCHEMA = "doc_id long, version int, places array<int>, anchors array<long>, contents array<long>"
_SPANS_SCHEMA = "doc_id long, version int, first int, count int"


def remove_duplicate_substrings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every word in a window of `width` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. Returns `doc_id`, the remaining `text`, `n_removed` (a word count) and `removed`
    (the removed spans, as `first_word` and `n_words`). The remaining text keeps its whitespace.

    Texts with nothing to remove, including nulls and texts shorter than a window, are returned
    unchanged. Duplicates within a document, or between rows with the same id, are kept. Rows with a
    null id cannot be ordered, so they are left unchanged and cause no removals from other rows.
    """
    return _remove_duplicate_spans(docs, width).select(
        "doc_id", "text", "n_removed", "removed"
    )


def with_deduplicated_text(docs: DataFrame, width: int = 50) -> DataFrame:
    """Deduplicate `text` as in `remove_duplicate_substrings`, dropping documents that become empty."""
    deduplicated = _remove_duplicate_spans(docs, width).where(
        (F.col("n_removed") == 0) | (F.col("text") != "")
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_duplicate_windows(docs: DataFrame, width: int = 50) -> DataFrame:
    """Return `DOC_KEY`, `first` and `count` for the runs of windows that cover the words to remove."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    prepare_for_corpus(docs.sparkSession)
    texts = docs.select(*doc_key(), text_bytes()).where(F.col("doc_id").isNotNull())
    anchor_runs = materialize(
        texts.mapInArrow(
            lambda batches: _extract_anchor_runs(batches, width), _ANCHOR_RUNS_SCHEMA
        )
    )
    shared_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("content") < F.max("content")).alias("varies"),
        )
        .where("shared")
    )
    candidates = materialize(
        anchor_runs.join(prepare_for_skew_join(shared_anchors), "anchor")
    )
    owners = prepare_for_skew_join(
        _find_owner_docs(candidates).withColumnRenamed("doc_id", "owner")
    )
    runs_with_owner = materialize(candidates.join(owners, ["anchor", "content"]))
    delete_materialized(anchor_runs, candidates)

    is_duplicate = F.col("doc_id") > F.col("owner")
    variants = runs_with_owner.where(F.col("varies") & ~is_duplicate)
    windows = (
        filter_possible_matches(texts, variants, *DOC_KEY)
        .join(_spans_per_document(variants, "anchor"), DOC_KEY)
        .mapInArrow(lambda batches: _extract_windows(batches, width), _WINDOWS_SCHEMA)
    )
    duplicate_runs = runs_with_owner.where(is_duplicate).select(
        *DOC_KEY, "first", "count"
    )
    return duplicate_runs.unionByName(_find_duplicate_spans(materialize(windows)))


def _find_owner_docs(df: DataFrame) -> DataFrame:
    return df.groupBy("anchor", "content").agg(F.min("doc_id").alias("doc_id"))


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return each document's runs of candidate windows that are owned by another document.

    Each window is joined back only to its owner (the smallest `doc_id`), however many documents
    contain it. Each document is checked once against its owned windows, so work is linear in length.
    """
    exploded_windows = F.inline(F.arrays_zip("anchors", "contents")).alias(
        "anchor", "content"
    )
    owned = _find_owner_docs(windows.select("doc_id", exploded_windows))
    owned = owned.groupBy("doc_id").agg(F.collect_list("content").alias("own"))
    return (
        windows.drop("anchors")
        .join(owned, "doc_id", "left")
        .mapInArrow(_not_owned, _SPANS_SCHEMA)
    )


def _not_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_with_row_index(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        row_index = lists.value_parent_indices().to_numpy()
        return row_index, arrays.combine_hashes(
            lists.flatten().to_numpy().view(np.uint64), row_index
        )

    for batch in batches:
        row_index, hashes = hash_with_row_index(batch["contents"])
        is_duplicate = ~np.isin(hashes, hash_with_row_index(batch["own"])[1])
        row_index, positions = (
            row_index[is_duplicate],
            batch["places"].flatten().to_numpy()[is_duplicate],
        )
        runs = arrays.run_bounds(row_index, positions - np.arange(len(positions)))
        keys = {name: batch[name].take(row_index[runs[:-1]]) for name in DOC_KEY}
        yield arrays.make_sparse_batch(
            _SPANS_SCHEMA, **keys, first=positions[runs[:-1]], count=np.diff(runs)
        )


def _spans_per_document(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each document's distinct spans. The list size is bounded by the document's word count."""
    spans = F.collect_set(F.struct("first", "count", *extra_cols))
    return runs.groupBy(*DOC_KEY).agg(spans.alias("spans"))


def _remove_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    spans_type = "array<struct<first_word: bigint, n_words: bigint>>"

    @F.arrow_udf(f"text binary, n_removed long, removed {spans_type}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [
            _remove_spans(texts[rows], spans[rows], width)
            for rows in arrays.slice_by_bytes(texts)
        ]
        return pa.concat_arrays(parts)

    spans = F.col("spans")
    original_text = F.col("row.text").cast("string")
    affected_text = (
        F.when(spans.isNotNull(), original_text).otherwise("").cast("binary")
    )
    # Force a sort-merge join: spans compress so well that stored size is unreliable for broadcasts.
    duplicate_spans = materialize(
        _spans_per_document(find_duplicate_windows(docs, width))
    ).hint("merge")
    return (
        join_findings(to_keyed_rows(docs), duplicate_spans)
        .select(
            "doc_id", "row", F.inline(F.array(remove_spans_udf(affected_text, spans)))
        )
        .withColumn(
            "text",
            F.when(F.col("n_removed") > 0, F.col("text").cast("string")).otherwise(
                original_text
            ),
        )
    )


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal runs of consecutive windows with the same anchor.

    All texts in a batch are recompressed as one sequence. This is safe because a window's anchor
    depends only on the words inside it.
    """
    for batch in arrays.split_batches(batches, arrays.BATCH_BYTES // 2):
        words = arrays.split_words(batch["text"])
        n_windows = np.maximum(np.diff(words.bounds) - width + 1, 0)
        window_starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
        doc_index = np.repeat(np.arange(len(batch)), n_windows)
        anchors, content_hashes = parse_windows(words.names(), width)[:, window_starts]
        bounds = arrays.run_bounds(anchors, doc_index)
        run_starts, counts = bounds[:-1], np.diff(bounds)
        offset_in_run = np.arange(len(window_starts)) - np.repeat(run_starts, counts)
        positional_hashes = arrays.combine_hashes(content_hashes, offset_in_run)
        yield arrays.make_sparse_batch(
            _ANCHOR_RUNS_SCHEMA,
            **{name: batch[name].take(doc_index[run_starts]) for name in DOC_KEY},
            anchor=anchors[run_starts].view(np.int64),
            content=arrays.group_sums(positional_hashes, bounds).view(np.int64),
            first=window_starts[run_starts] - words.bounds[doc_index[run_starts]],
            count=counts,
        )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, anchor and content hash of every window in each text's `spans`."""
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(batch["text"])
        doc_index, first, count, anchor = _flatten_spans(batch["spans"])
        # A window's symbols depend only on its own words, so only the spans need recompressing.
        n_words = count + width - 1
        word_hashes = words.names()[
            arrays.concat_ranges(words.bounds[doc_index] + first, n_words)
        ]
        window_starts = arrays.concat_ranges(
            arrays.lengths_to_bounds(n_words)[:-1], count
        )
        content_hashes = parse_windows(word_hashes, width)[1, window_starts]
        doc_index = doc_index.repeat(count)
        positions = arrays.concat_ranges(first, count)
        bounds = np.searchsorted(doc_index, np.arange(len(batch) + 1)).astype(np.int32)
        flat_columns = {
            "places": positions.astype(np.int32),
            "anchors": anchor.repeat(count),
            "contents": content_hashes.view(np.int64),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in flat_columns.items()
        }
        yield pa.record_batch({name: batch[name] for name in DOC_KEY} | list_columns)


def _flatten_spans(spans: pa.ListArray) -> list[np.ndarray]:
    """Return each span's parent row index, followed by one array per span field."""
    row_index = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return [row_index, *(field.to_numpy() for field in spans.flatten().flatten())]


def _remove_spans(texts: pa.Array, spans: pa.ListArray, width: int) -> pa.StructArray:
    words = arrays.split_words(texts)
    offsets = arrays.flatten_binary(texts)[1]
    n_words = len(words.starts)
    row_index, first, count = _flatten_spans(spans)
    first = first + words.bounds[row_index]
    is_covered = arrays.coverage_mask(first, first + count + width - 1, n_words)

    doc_index = arrays.group_indices(words.bounds)
    runs = arrays.run_bounds(is_covered, doc_index)
    is_removed = is_covered[runs[:-1]]
    first = runs[:-1][is_removed]
    stop = runs[1:][is_removed]
    doc_index = doc_index[first]
    # Also remove each span's trailing whitespace, or its leading whitespace at the end of a text.
    at_start = first == words.bounds[doc_index]
    at_end = stop == words.bounds[doc_index + 1]
    whitespace_start = np.where(at_start, offsets[doc_index], words.ends[first - 1])
    byte_starts = np.where(at_end, whitespace_start, words.starts[first])
    byte_stops = np.where(
        at_end, offsets[doc_index + 1], words.starts[np.minimum(stop, n_words - 1)]
    )

    doc_span_bounds = np.searchsorted(doc_index, np.arange(len(texts) + 1))
    output_bounds = (
        offsets - arrays.lengths_to_bounds(byte_stops - byte_starts)[doc_span_bounds]
    )
    output_bytes = words.data[
        ~arrays.coverage_mask(byte_starts, byte_stops, len(words.data))
    ]
    removed = pa.StructArray.from_arrays(
        [first - words.bounds[doc_index], stop - first], ["first_word", "n_words"]
    )
    columns = {
        "text": arrays.to_binary_column(output_bytes, output_bounds),
        "n_removed": arrays.group_sums(stop - first, doc_span_bounds),
        "removed": pa.ListArray.from_arrays(doc_span_bounds.astype(np.int32), removed),
    }
    return pa.record_batch(columns).to_struct_array()
