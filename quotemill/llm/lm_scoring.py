"""Score texts with a byte-level context-tree model and an add-one smoothed unigram baseline.

The first scan counts words and byte n-grams, and Spark converts the counts into a table of log
probabilities. A second scan sums them per document. A bounded number of the most frequent entries
are broadcast for map-side lookup. Only the rest are joined, so hot keys do not skew the shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.context_tree import MAX_DEPTH, SPLIT_DEPTH, gram_log_probabilities
from quotemill.llm.documents import (
    DOC_KEY,
    doc_key,
    join_on_doc_key,
    prepare_for_corpus,
    text_bytes,
)
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.session import delete_materialized, materialize

WORD, GRAM = 0, 1
# This byte never occurs in valid UTF-8. It pads the start of a text and marks its end.
_BOUNDARY_BYTE = 0xFF
_END_TOKEN = 0
_MAX_PENDING_COUNTS = 3_000_000
_GRAM_BLOCK = 1 << 21
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, version int, copies long, kind int, key long, times long, "
    "n_bytes long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    depth: int = 4,
    max_broadcast_entries: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where `learn_from` is true (all rows by default) and score every row.

    ASCII letters are lowercased first. The result contains `doc_id`, `n_bytes` and:

    - `score`: the log10 probability of the text's bytes and end marker under context-tree
      weighting, with contexts of up to `depth` bytes.
    - `bits_per_byte`: `score` as a code length per byte, counting the end marker as a byte.
    - `n_tokens`: the number of words delimited by ASCII whitespace, plus an end token.
    - `n_known`: the number of those tokens seen in training.
    - `train_tokens`: the total number of training tokens.
    - `base_score`: the text's log10 probability under the add-one smoothed unigram model.

    A null or empty text consists of the end marker only. With no training rows, every byte costs
    eight bits. Duplicate rows are counted and returned once per occurrence. `max_broadcast_entries`
    limits the number of words and of n-grams to broadcast, and does not affect the result.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SPLIT_DEPTH} to {MAX_DEPTH}")
    spark = prepare_for_corpus(docs.sparkSession)
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    counts = materialize(
        docs.select(text_bytes(), is_training.alias("learns"))
        .mapInArrow(
            lambda batches: _count_keys(batches, depth),
            "kind int, key long, count long",
        )
        .groupBy("kind", "key")
        .agg(F.sum("count").alias("count"))
    )
    model, train_tokens = _fit_model(counts, depth)
    delete_materialized(counts)
    lookups = spark.sparkContext.broadcast(
        [
            _collect_top_entries(model, kind, max_broadcast_entries)
            for kind in (WORD, GRAM)
        ]
    )
    partial_scores = materialize(
        docs.select(*doc_key(), text_bytes()).mapInArrow(
            lambda batches: _look_up(batches, lookups.value, depth),
            _PARTIAL_SCORES_SCHEMA,
        )
    )
    return _aggregate_scores(partial_scores, model).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def _fit_model(counts: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Return the counts with a `log10_p` column added, and the number of training tokens."""
    is_word = F.col("kind") == WORD
    count = F.col("count")
    n_tokens, vocab_size, n_ngrams = counts.agg(
        F.coalesce(F.sum(F.when(is_word, count)), F.lit(0)),
        F.count_if(is_word & (count > 0)),
        F.count_if(~is_word),
    ).first()
    smoothed_log10_p = F.log10((count + 1) / (n_tokens + vocab_size + 1))
    unigrams = counts.where(is_word).withColumn("log10_p", smoothed_log10_p)
    ngrams = gram_log_probabilities(counts.where(~is_word), n_ngrams, depth)
    return (
        materialize(unigrams.unionByName(ngrams.withColumn("kind", F.lit(GRAM)))),
        n_tokens,
    )


def _collect_top_entries(
    model: DataFrame, kind: int, size: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Collect up to `size` of the most frequent entries as a key index, `log10_p` and `count > 0`.

    Both arrays end in a zero sentinel, which is selected when the index returns -1 for a missing key.
    """
    entries = model.where(F.col("kind") == kind)
    freq_bucket = F.floor(8 * F.log2(F.col("count") + 1))
    min_bucket, running_total = None, 0
    for bucket, n_entries in sorted(
        entries.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        running_total += n_entries
        if running_total <= size:
            min_bucket = bucket
    table = (
        entries.where(freq_bucket >= F.lit(min_bucket))
        .select("key", "log10_p", "count")
        .toArrow()
    )
    keys, log10_p, count = (column.to_numpy() for column in table.columns)
    return (
        pd.Index(_scramble_keys(keys)),
        np.append(log10_p, 0.0),
        np.append(count > 0, False),
    )


def _aggregate_scores(partial_scores: DataFrame, model: DataFrame) -> DataFrame:
    """Join the keys that were not broadcast to the model and add them to each document's totals."""
    is_word = F.col("kind") == WORD
    occurrences = F.col("times")
    rare_entries = partial_scores.where(F.col("kind").isNotNull()).join(
        model, ["kind", "key"]
    )
    rare_scores = rare_entries.select(
        *DOC_KEY,
        F.when(is_word & (F.col("count") > 0), occurrences).alias("n_known"),
        F.when(is_word, occurrences * F.col("log10_p")).alias("base_score"),
        F.when(~is_word, occurrences * F.col("log10_p")).alias("score"),
    )
    count_columns = ("n_bytes", "n_tokens", "n_known")
    doc_scores = partial_scores.where(F.col("kind").isNull())
    totals = (
        doc_scores.unionByName(rare_scores, allowMissingColumns=True)
        .groupBy(*DOC_KEY)
        .agg(
            *[
                F.expr(f"sum({name}) div sum(copies)").alias(name)
                for name in count_columns
            ],
            *[
                (F.sum(name) / F.sum("copies")).alias(name)
                for name in ("base_score", "score")
            ],
        )
    )
    return join_on_doc_key(doc_scores.select(*DOC_KEY), prepare_for_skew_join(totals))


def _extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all words and end tokens, and each text's bounds within those keys."""
    words = arrays.split_words(texts, arrays.FOLD_CASE)
    keys = np.insert(words.names().view(np.int64), words.bounds[1:], _END_TOKEN)
    return keys, words.bounds + np.arange(len(words.bounds))


def _iter_gram_blocks(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-gram keys, one per byte or end marker, with each text's bounds in the block."""
    data, offsets = arrays.flatten_binary(texts)
    data = np.insert(
        arrays.translate_bytes(data, arrays.FOLD_CASE), offsets[1:], _BOUNDARY_BYTE
    )
    bounds = offsets + np.arange(len(offsets))
    windows = arrays.uint64_windows(
        np.concatenate([np.zeros(depth, np.uint8), data])
    ).view(np.int64)
    for start in range(0, len(data), _GRAM_BLOCK):
        stop = min(start + _GRAM_BLOCK, len(data))
        keys = windows[start:stop] & (1 << 8 * (depth + 1)) - 1
        for context_length in range(depth):
            # Mask context bytes from the previous text by setting all their bits (the boundary byte).
            positions = bounds[:-1] + context_length
            positions = positions[
                (positions < bounds[1:]) & (positions >= start) & (positions < stop)
            ]
            keys[positions - start] |= (1 << 8 * (depth - context_length)) - 1
        yield keys, np.clip(bounds, start, stop) - start


def _keys(texts: pa.Array, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    yield WORD, *_extract_token_keys(texts)
    for keys, bounds in _iter_gram_blocks(texts, depth):
        yield GRAM, keys, bounds


def _scramble_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash so that keys are evenly distributed in a hash table."""
    return keys.view(np.uint64) * arrays.GOLDEN_GAMMA


def _count_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial training counts for a partition's keys. Keys only in non-training rows get 0."""
    pending = {WORD: [], GRAM: []}

    def flush(kind: int) -> pa.RecordBatch:
        keys, counts = arrays.sum_by_key(*map(np.concatenate, zip(*pending[kind])))
        pending[kind].clear()
        kinds = np.full(len(keys), kind, np.int32)
        return pa.record_batch({"kind": kinds, "key": keys, "count": counts})

    for batch in arrays.split_batches(batches, 2 * arrays.BATCH_BYTES):
        is_training = batch["learns"].to_numpy(zero_copy_only=False)
        for weight in np.unique(is_training):
            for kind, keys, _ in _keys(
                batch["text"].filter(is_training == weight), depth
            ):
                distinct, counts = np.unique(keys, return_counts=True)
                pending[kind].append((distinct, counts * weight))
                if sum(len(part) for part, _ in pending[kind]) > _MAX_PENDING_COUNTS:
                    yield flush(kind)
    yield from (flush(kind) for kind in pending if pending[kind])


def _look_up(
    batches: Iterator[pa.RecordBatch], lookups: list, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row of partial sums per document, plus a row for each of its keys not in `lookups`."""
    for batch in arrays.split_batches(batches):
        sums = np.zeros((2, len(batch)))
        for kind, keys, bounds in _keys(batch["text"], depth):
            index, log10_p, is_known = lookups[kind]
            positions = index.get_indexer(_scramble_keys(keys))
            sums[kind] += arrays.group_sums(log10_p[positions], bounds)
            if kind == WORD:
                n_tokens = np.diff(bounds)
                n_known = arrays.group_sums(
                    is_known[positions].astype(np.int64), bounds
                )
            missing = np.flatnonzero(positions < 0)
            rare_keys, counts, rare_bounds = arrays.distinct_per_group(
                keys[missing], np.searchsorted(missing, bounds)
            )
            doc_keys = batch.select(DOC_KEY).take(arrays.group_indices(rare_bounds))
            yield _build_partial_scores(
                doc_keys,
                kind=np.full(len(rare_keys), kind),
                key=rare_keys,
                times=counts,
            )
        yield _build_partial_scores(
            batch,
            copies=np.ones(len(batch), np.int64),
            n_bytes=np.diff(arrays.flatten_binary(batch["text"])[1]),
            n_tokens=n_tokens,
            n_known=n_known,
            base_score=sums[WORD],
            score=sums[GRAM],
        )


def _build_partial_scores(
    doc_keys: pa.RecordBatch, **columns: np.ndarray
) -> pa.RecordBatch:
    return arrays.make_sparse_batch(
        _PARTIAL_SCORES_SCHEMA, **{name: doc_keys[name] for name in DOC_KEY}, **columns
    )
