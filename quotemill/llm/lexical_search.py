"""Exact top-k BM25 search with integer scores over a K^2-treap index.

Each task indexes the documents it reads into shards. A shard is a term-document matrix of
*impacts*, the document-dependent part of BM25. A term's row index is the number of postings before
it. Empty rows cost nothing in a treap, and this spacing separates frequent terms into their own
cells early, which keeps the cells' upper bounds tight.

Queries are broadcast to all shards in blocks of bounded size. Only term counts and each task's top
documents are shuffled, so neither frequent terms nor duplicate documents cause skew.

A large index is searched in *waves* of increasing size. Each query's kth best score so far is the
threshold for the next wave, whose tasks can then prune more ranges and emit only a few hits in
total instead of k each.
"""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.folders import Folder
from quotemill.llm import arrays
from quotemill.llm.bloom import filter_possible_matches
from quotemill.llm.documents import (
    doc_id,
    fold_case,
    prepare_for_corpus,
    text,
    text_bytes,
    words,
)
from quotemill.llm.k2_treap import PackedTreap, Treap, pack_treap
from quotemill.operators.rows import top_per_key
from quotemill.operators.series import RunningAggregate, with_running_aggregates
from quotemill.session import delete_materialized, materialize

# Target number of terms per broadcast query block. A single query is never split across blocks.
BLOCK_TERMS = 1 << 18
# Queries are batched per treap traversal so that query terms times shard documents stays below this.
DESCENT_CELLS = 1 << 23
# Factor by which the searched fraction of the index grows with each wave.
WAVE_GROWTH = 4
# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SEPARATORS = bytes(n for n in range(128) if not chr(n).isalnum())
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SHARD_SCHEMA = (
    "doc_ids array<long>, terms array<binary>, holders array<long>, height long, "
    "level_sizes array<long>, drop_bits array<long>, quadrants binary, row_offsets binary, "
    "column_offsets binary, drops binary, column_bits long"
)
# Each shard is a multi-megabyte row, so Parquet must check the row group size after every row.
_SHARD_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_TOTALS = "_totals"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation `k1` in tenths, and length normalisation `b` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return `k1 * (1 - b + b * length / avg_length)` for each document, in thousandths."""
        scaled_lengths = self.b_percent * lengths.astype(object) * n_docs // n_terms
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted, sharded index. `n_docs` counts the documents with at least one term."""

    shards: DataFrame
    n_docs: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load the index that `build_index` wrote to `path`."""
        totals = json.loads(Folder(prepare_for_corpus(spark), path).read_note(_TOTALS))
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path), totals["n_docs"])

    def waves(self) -> list[DataFrame]:
        """Split the shards into growing waves by file name hash. The first roughly fills all cores."""
        cores = self.shards.sparkSession.sparkContext.defaultParallelism
        ends = [max(self.shards.rdd.getNumPartitions(), 1)]
        while ends[0] >= WAVE_GROWTH * cores:
            ends.insert(0, ends[0] // WAVE_GROWTH)
        bucket = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(ends[-1]))
        return [
            self.shards.where(bucket.between(start, end - 1))
            for start, end in pairwise([0, *ends])
        ]


def build_index(
    docs: DataFrame,
    path: str,
    scoring: Bm25Params = Bm25Params(),
    shard_bytes: int = 6 << 20,
) -> LexicalIndex:
    """Index all terms of all documents and write the index to the new directory `path`.

    Terms are compared bytewise after lowercasing ASCII letters. Texts that are null, empty or have
    no terms are excluded from both the index and the corpus statistics. Duplicate rows and rows
    with a null ID each count as a document. A text larger than `shard_bytes` gets its own shard.
    """
    spark = prepare_for_corpus(docs.sparkSession)
    texts = docs.select(doc_id(), text_bytes())

    @F.arrow_udf("long")
    def count_terms(batch: pa.Array) -> pa.Array:
        counts = [
            np.diff(_terms(batch[rows]).bounds) for rows in arrays.slice_by_bytes(batch)
        ]
        return pa.array(np.concatenate(counts))

    lengths = texts.select(count_terms("text").alias("n"))
    n_docs, n_terms = lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, shard_bytes):
            if len((tokens := _terms(batch["text"])).starts):
                length_norms = scoring.damping(np.diff(tokens.bounds), n_docs, n_terms)
                yield _build_shard(batch["doc_id"], tokens, length_norms)

    texts.mapInArrow(index_partition, _SHARD_SCHEMA).write.options(
        **_SHARD_PARQUET_OPTIONS
    ).parquet(path)
    Folder(spark, path).write_note(
        _TOTALS, json.dumps({"n_docs": n_docs, "n_terms": n_terms})
    )
    return LexicalIndex.open(spark, path)


def search(index: LexicalIndex, items: DataFrame, k: int = 50) -> DataFrame:
    """Return each item's top `k` documents with a positive score: `item_id`, `rank`, `doc_id`, `score`.

    `items` must have `item_id` and `text` columns. The score is the sum, over the item's distinct
    terms, of the inverse document frequency (IDF) in thousandths times the impact in millionths,
    each rounded down. Ties are broken by ascending `doc_id`, nulls last. Rows with the same
    `item_id`, including null, are merged into one query with the union of their terms. Items with
    no indexed terms produce no rows.
    """
    if k < 1:
        raise ValueError("ask for at least one document")
    prepare_for_corpus(items.sparkSession)
    term = F.explode(F.array_distinct(words(fold_case(text()), _TERM))).alias("term")
    terms = F.collect_set(F.col("term")).cast("array<binary>").alias("terms")
    item_terms = materialize(
        items.select("item_id", term).groupBy("item_id").agg(terms)
    )
    # The inclusive running term count serves as the query ID and also determines the query's block.
    numbered = with_running_aggregates(
        item_terms, [], ["item_id"], query=RunningAggregate(F.sum, F.size("terms"))
    )
    queries = materialize(
        numbered.withColumn("block", F.floor(F.col("query") / BLOCK_TERMS))
    )
    block_ids = [row.block for row in queries.select("block").distinct().collect()] or [
        0
    ]
    weights = materialize(
        _term_weights(index, item_terms.select(F.explode("terms").alias("term")))
    )
    ranked = [
        _search_block(index, queries.where(F.col("block") == n), weights, k)
        for n in block_ids
    ]
    delete_materialized(item_terms, queries, weights)
    return reduce(DataFrame.unionByName, ranked)


class _QueryBlock(NamedTuple):
    """Query i has ID `numbers[i]` and the slice `bounds[i]:bounds[i + 1]` of `terms` and `weights`."""

    numbers: np.ndarray
    bounds: np.ndarray
    terms: pa.Array
    weights: np.ndarray


def _search_block(
    index: LexicalIndex, queries: DataFrame, weights: DataFrame, k: int
) -> DataFrame:
    block = _build_query_block(queries, weights)
    results = []
    # Broadcast a plain tuple, since a pickled _QueryBlock references a class workers cannot import.
    block_broadcast = queries.sparkSession.sparkContext.broadcast(tuple(block))
    for shards in index.waves():
        thresholds = (
            _top_k_thresholds(block, results[-1], k)
            if results
            else np.ones(len(block.numbers), np.int64)
        )
        hits = shards.mapInArrow(
            partial(_best_of_shards, block_broadcast, k, thresholds),
            "query long, doc_id long, score long",
        )
        if results:
            hits = hits.union(results[-1].select(*_HITS_SCHEMA.names))
        top_hits = top_per_key(
            hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
        )
        results.append(
            materialize(
                top_hits.join(F.broadcast(queries.select("query", "item_id")), "query")
            )
        )
    block_broadcast.unpersist()
    delete_materialized(*results[:-1])
    return results[-1].select(
        "item_id", F.col("place").alias("rank"), "doc_id", "score"
    )


def _top_k_thresholds(block: _QueryBlock, top_hits: DataFrame, k: int) -> np.ndarray:
    """Return the minimum score that can still enter `top_hits` for each query in the block."""
    kth_hits = top_hits.where(F.col("place") == k).select("query", "score").toArrow()
    thresholds = np.ones(len(block.numbers), np.int64)
    thresholds[block.numbers.searchsorted(kth_hits["query"].to_numpy())] = kth_hits[
        "score"
    ].to_numpy()
    return thresholds


def _term_weights(index: LexicalIndex, asked: DataFrame) -> DataFrame:
    """Return the IDF `weight` of each query `term` in `asked`, keeping only positive weights.

    The result may include a few extra terms from Bloom filter false positives. A single scan of
    the shards' term lists serves all query blocks.
    """
    doc_freqs = index.shards.select(
        F.inline(F.arrays_zip("terms", "holders")).alias("term", "n")
    )
    idf = F.floor(1000 * F.log(F.lit(2 * index.n_docs + 2) / (2 * F.sum("n") + 1)))
    weights = (
        filter_possible_matches(doc_freqs, asked, "term")
        .groupBy("term")
        .agg(idf.alias("weight"))
    )
    return weights.where(F.col("weight") > 0)


def _build_query_block(queries: DataFrame, weights: DataFrame) -> _QueryBlock:
    """Collect one block's query terms and weights to the driver, dropping terms with no weight."""
    query_terms = queries.select("query", F.explode("terms").alias("term"))
    table = weights.join(F.broadcast(query_terms), "term").toArrow().sort_by("query")
    query_ids = table["query"].to_numpy()
    bounds = arrays.run_bounds(query_ids)
    terms = table["term"].combine_chunks()
    return _QueryBlock(
        query_ids[bounds[:-1]], bounds, terms, table["weight"].to_numpy()
    )


def _terms(texts: pa.Array) -> arrays.Words:
    return arrays.split_words(texts, _TERM_TRANSLATION_TABLE)


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Merge or split the input batches so that each holds about `size` bytes of text."""
    pending = []
    for batch in batches:
        if len(batch):
            *full_batches, remainder = arrays.split_batches(
                [pa.concat_batches([*pending, batch])], size
            )
            yield from full_batches
            pending = [remainder]
    yield from pending


def _build_shard(
    doc_ids: pa.Array, tokens: arrays.Words, length_norms: np.ndarray
) -> pa.RecordBatch:
    """Build a shard with documents sorted by length, since equal lengths give similar impacts."""
    term_ids, terms = tokens.encoded()
    lengths = np.diff(tokens.bounds)
    doc_order = np.argsort(-lengths, kind="stable")
    postings = term_ids.astype(np.int64) << 32 | np.argsort(doc_order).repeat(lengths)
    postings.sort()
    run_bounds = arrays.run_bounds(postings)
    postings = postings[run_bounds[:-1]]
    term_freqs = np.diff(run_bounds)
    columns = postings & 0xFFFFFFFF
    doc_freqs = np.bincount(postings >> 32)
    impacts = (
        10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_order][columns])
    )
    treap = pack_treap(
        arrays.lengths_to_bounds(doc_freqs)[:-1].repeat(doc_freqs), columns, impacts
    )

    list_fields = {
        "doc_ids": doc_ids.take(doc_order[: np.count_nonzero(lengths)]),
        "terms": terms,
        "holders": pa.array(doc_freqs),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_fields.items()
    }
    return pa.record_batch(
        row | {name: [value] for name, value in treap._asdict().items()}
    )


def _best_of_shards(
    shared: Broadcast, k: int, floors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top `k` hits per query that meet the score thresholds in `floors`.

    After each shard, a query's threshold is raised to its kth best score in this partition.
    """
    block = _QueryBlock(*shared.value)
    top_hits = _HITS_SCHEMA.empty_table()
    floors = floors.copy()
    sort_keys = [
        ("query", "ascending"),
        ("score", "descending"),
        ("doc_id", "ascending"),
    ]
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        top_hits = pa.concat_tables(
            [top_hits, *_search_shard(shard, block, k, floors)]
        ).sort_by(sort_keys)
        query_indices = top_hits["query"].to_numpy()
        rank = np.arange(1, len(query_indices) + 1) - query_indices.searchsorted(
            query_indices
        )
        floors[query_indices[rank == k]] = top_hits["score"].to_numpy()[rank == k]
        top_hits = top_hits.filter(rank <= k)
    query_ids = pa.array(block.numbers[top_hits["query"].to_numpy()])
    yield from top_hits.set_column(0, "query", query_ids).to_batches()


def _search_shard(
    shard: pa.StructScalar, block: _QueryBlock, k: int, floors: np.ndarray
) -> Iterator[pa.Table]:
    """Yield up to `k` top-scoring documents per query from one shard."""
    treap = Treap(PackedTreap(*(shard[field].as_py() for field in PackedTreap._fields)))
    doc_ids = shard["doc_ids"].values
    doc_id_ranks = np.argsort(pc.sort_indices(doc_ids).to_numpy())
    term_ids = pc.index_in(block.terms, shard["terms"].values).fill_null(-1).to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    rows = arrays.lengths_to_bounds(shard["holders"].values.to_numpy())[
        term_ids[matched]
    ]
    weights = block.weights[matched]
    bounds = matched.searchsorted(block.bounds)
    for query_slice in arrays.slice_by_size(
        (np.diff(bounds) + 1) * treap.width, DESCENT_CELLS
    ):
        offsets = bounds[query_slice.start : query_slice.stop + 1]
        term_slice = slice(offsets[0], offsets[-1])
        result = treap.top_columns(
            rows[term_slice],
            weights[term_slice],
            offsets - offsets[0],
            k,
            floors[query_slice],
        )
        query_indices, columns, scores = result
        order = np.lexsort((doc_id_ranks[columns], -scores, query_indices))
        order = order[
            np.arange(len(query_indices)) - query_indices.searchsorted(query_indices)
            < k
        ]
        hits = [
            query_indices[order] + query_slice.start,
            doc_ids.take(columns[order]),
            scores[order],
        ]
        yield pa.table(hits, schema=_HITS_SCHEMA)
