"""Pack documents into token sequences so that related documents share a context window.

Documents are partitioned into size-bounded shards by a word-level MinHash, which collides for two
documents with probability equal to their Jaccard similarity. Each shard builds an inverted index
with BM25 weights from corpus-wide statistics. A window starts with a seed document and is filled
with unused neighbours from the same shard, ranked by querying with all of the seed's terms. The
document that overflows is split and seeds the next window, so only the last window of a shard
needs padding.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.documents import doc_id, prepare_for_corpus, text, text_bytes
from quotemill.llm.tokenizing import BATCH_BYTES, Encoder

# Number of word hash buckets for corpus statistics. Bounds the size of the broadcast.
WORD_BUCKETS = 1 << 18
# Terms that occur in more than this fraction of a shard's texts are stored as dense weight rows.
_DENSE_THRESHOLD = 1 / 12
# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Per-row overhead counted towards shard size, so that empty texts cannot skew a single shard.
_ROW_BYTES = 256
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into pieces of packed sequences.

    Returns one row per piece: `doc_id`, its `start` in the document, its `length`, the document's
    `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian
    uint32 values. Sequence ids are unique but not consecutive. The result is independent of the
    input partitioning unless there are duplicate rows.

    A null or empty text yields only `end_id`, and a long text spans as many sequences as needed.
    Rows with a null id are packed normally, and duplicate rows are packed once per occurrence. Ties
    between neighbours are broken by a hash of their id and text.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for a token")
    spark = prepare_for_corpus(docs.sparkSession)
    encoder = Encoder(spark, tokenizer_path)
    texts = docs.select(
        doc_id(), text_bytes(), F.xxhash64(doc_id(), text()).alias("draw")
    )
    corpus_stats = spark.sparkContext.broadcast(_compute_corpus_stats(texts))

    @F.arrow_udf("long")
    def assign_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Topics map to consecutive byte ranges, so a large topic spans multiple shards.
        topic_bounds = corpus_stats.value["topic_bounds"]
        seen_counts = Counter()
        for batch, row_hashes in batches:
            topic = np.concatenate(
                [
                    _assign_topics(*_terms(batch[rows]))
                    for rows in arrays.slice_by_bytes(batch)
                ]
            )
            topic_bytes = np.maximum(topic_bounds[topic + 1] - topic_bounds[topic], 1)
            yield pa.array(
                (
                    topic_bounds[topic]
                    + _salt_duplicates(row_hashes, seen_counts) % topic_bytes
                )
                // shard_bytes
            )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        shard_texts = shard["text"].combine_chunks()
        ids, bounds = _encode_texts(encoder, shard_texts, end_id)
        lengths = np.diff(bounds)
        index = Bm25Index(
            shard_texts, corpus_stats.value["idf"], corpus_stats.value["mean_terms"]
        )
        pieces = np.array(list(fill_windows(index, lengths.tolist(), sequence_length)))
        doc, start, length, window, offset = np.ascontiguousarray(pieces.T)
        piece_tokens = [
            ids[pos : pos + n] for pos, n in zip(bounds[doc] + start, length)
        ]
        columns = {
            "doc_id": shard["doc_id"].take(doc),
            "start": start,
            "length": length,
            "doc_tokens": lengths[doc],
            "sequence_id": shard["shard"][0].as_py() << 32 | window,
            "offset": offset,
            "ids": arrays.to_binary_column(
                np.concatenate(piece_tokens), arrays.lengths_to_bounds(length)
            ),
        }
        return pa.table(columns)

    sharded = texts.withColumn("shard", assign_shards("text", "draw"))
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, padded `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class Bm25Index:
    """An inverted index over the texts of one shard."""

    def __init__(self, texts: pa.Array, idf: np.ndarray, mean_terms: float):
        parts = [
            arrays.distinct_per_group(*_terms(texts[rows]))
            for rows in arrays.slice_by_bytes(texts)
        ]
        term_hashes, tf = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        self._doc_bounds = arrays.lengths_to_bounds(
            np.concatenate([np.diff(part[2]) for part in parts])
        )
        doc = arrays.group_indices(self._doc_bounds)
        relative_length = arrays.group_sums(tf, self._doc_bounds) / mean_terms
        length_norm = _K1 * (1 - _B + _B * relative_length)
        weights = (
            idf[_word_bucket(term_hashes)] * tf * (_K1 + 1) / (tf + length_norm[doc])
        )

        order = np.argsort(term_hashes)
        self._term_bounds = arrays.run_bounds(term_hashes[order])
        self._terms = np.empty_like(order)
        self._terms[order] = arrays.group_indices(self._term_bounds)
        doc_freq = np.diff(self._term_bounds)
        self._posted_docs = doc[order]
        self._posted_weights = weights[order]

        # Skip terms that occur in only one text, since they cannot match a neighbour.
        is_dense = doc_freq > max(_DENSE_THRESHOLD * len(texts), 1)
        self._is_sparse = (doc_freq > 1) & ~is_dense
        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((np.count_nonzero(is_dense), len(texts)), np.float32)
        dense_mask = is_dense[self._terms]
        self._dense[self._dense_row[self._terms[dense_mask]], doc[dense_mask]] = (
            weights[dense_mask]
        )

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Return the indices of unused texts sharing a term with the seed, by descending score."""
        query = self._terms[self._doc_bounds[seed] : self._doc_bounds[seed + 1]]
        sparse_terms = query[self._is_sparse[query]]
        dense_rows = self._dense_row[query]
        starts = self._term_bounds[sparse_terms]
        postings = arrays.concat_ranges(
            starts, self._term_bounds[sparse_terms + 1] - starts
        )
        docs = self._posted_docs[postings]
        weights = self._posted_weights[postings]
        dense_scores = self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)
        scores = (np.bincount(docs, weights, len(unused)) + dense_scores) * unused
        matches = np.flatnonzero(scores)
        return matches[np.argsort(-scores[matches], kind="stable")]


def fill_windows(
    index: Bm25Index, lengths: list[int], window_size: int
) -> Iterator[tuple[int, ...]]:
    """Fill windows greedily, yielding `(doc, start, length, window, offset)` for each piece."""
    unused = np.ones(len(lengths), bool)
    n_packed, seed, queue = 0, None, iter(())
    unused_docs = (doc for doc in range(len(lengths)) if unused[doc])
    for _ in lengths:
        if seed is not None:
            queue = iter(index.neighbours(seed, unused))
            seed = None
        doc = next(queue, None)
        if doc is None:
            doc = seed = next(unused_docs)
        unused[doc] = False
        start = 0
        while start < lengths[doc]:
            window, offset = divmod(n_packed, window_size)
            length = min(lengths[doc] - start, window_size - offset)
            yield doc, start, length, window, offset
            start = start + length
            n_packed = n_packed + length
            if offset + length == window_size:
                seed = doc


def _salt_duplicates(row_hashes: pa.Array, seen_counts: Counter) -> np.ndarray:
    """Return the row hashes, salting any that this task has already seen. Updates `seen_counts`."""
    row_hashes = row_hashes.to_numpy().copy()
    for row, row_hash in enumerate(row_hashes.tolist()):
        if seen_counts[row_hash]:
            row_hashes[row] = hash(
                (row_hash, seen_counts[row_hash], TaskContext.get().partitionId())
            )
        seen_counts[row_hash] += 1
    return row_hashes


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts, arrays.FOLD_CASE_AND_PUNCTUATION)
    return words.names(), words.bounds


def _word_bucket(term_hashes: np.ndarray) -> np.ndarray:
    return term_hashes.view(np.int64) & WORD_BUCKETS - 1


def _assign_topics(term_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bucket of each text's minimum word hash, or 0 for a text without words."""
    min_hashes = np.zeros(len(bounds) - 1, np.uint64)
    non_empty = np.flatnonzero(np.diff(bounds))
    min_hashes[non_empty] = np.minimum.reduceat(term_hashes, bounds[non_empty])
    return _word_bucket(min_hashes)


def _compute_corpus_stats(texts: DataFrame) -> dict:
    """Compute the IDF per word bucket, the mean terms per text, and each topic's byte range."""
    stat_names = ("holders", "topic_docs", "topic_terms", "topic_bytes")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(stat_names), WORD_BUCKETS), np.int64)
        for batch in arrays.split_batches(batches):
            term_hashes, bounds = _terms(batch["text"])
            np.add.at(
                sums[0],
                _word_bucket(arrays.distinct_per_group(term_hashes, bounds)[0]),
                1,
            )
            topics = _assign_topics(term_hashes, bounds)
            n_bytes = np.diff(arrays.flatten_binary(batch["text"])[1])
            for row, increment in zip(
                sums[1:], (1, np.diff(bounds), n_bytes + _ROW_BYTES)
            ):
                np.add.at(row, topics, increment)
        non_empty = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [non_empty, *(row[non_empty] for row in sums)], ["word_class", *stat_names]
        )

    schema = ", ".join(f"{name} long" for name in ("word_class", *stat_names))
    totals = (
        texts.select("text")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("word_class")
        .sum(*stat_names)
    )
    buckets, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    sums = np.zeros((len(stat_names), WORD_BUCKETS), np.int64)
    sums[:, buckets] = columns
    doc_freq = sums[0]
    n_docs = sums[1].sum()
    n_terms = sums[2].sum()
    doc_freq = np.minimum(doc_freq, n_docs)
    return {
        "idf": np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)),
        "mean_terms": max(n_terms, 1) / max(n_docs, 1),
        "topic_bounds": arrays.lengths_to_bounds(sums[3]),
    }


def _encode_texts(
    encoder: Encoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        encoder.encode(texts[rows])
        for rows in arrays.slice_by_bytes(texts, BATCH_BYTES)
    ]
    ids = np.concatenate([np.insert(ids, bounds[1:], end_id) for ids, bounds in parts])
    lengths = np.concatenate([np.diff(bounds) + 1 for _, bounds in parts])
    return ids.astype("<u4", copy=False), arrays.lengths_to_bounds(lengths)
