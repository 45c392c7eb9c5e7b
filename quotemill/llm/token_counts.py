"""Count tokens exactly, distributing very large documents across tasks.

A tokenizer first splits text into words from left to right, and no token crosses a word boundary.
Long texts are encoded in overlapping chunks. A chunk may start mid-word and be misaligned at first,
but once it produces a boundary that the previous chunk also produces, both are in the same state
and the rest of the chunk is correct. The first chunk is correct from the start, so by induction
every shared boundary is a true boundary. If an overlap has no shared boundary, the document is
re-encoded with larger overlaps, ultimately as a single chunk.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm import arrays
from quotemill.llm.documents import (
    DOC_KEY,
    doc_key,
    join_on_doc_key,
    prepare_for_corpus,
    text_bytes,
)
from quotemill.llm.tokenizing import BATCH_BYTES, Encoder
from quotemill.session import materialize

_OVERLAP_GROWTH_FACTOR = 16
# Pre-tokenizer lookahead past a word boundary, in characters. Special tokens add their length.
_LOOK_AHEAD = 4
_CHUNKS_SCHEMA = "doc_id long, version int, start long, text string"
_ENCODED_SCHEMA = (
    "doc_id long, version int, start long, n_tokens long, "
    "head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = 32768, overlap: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` (token count of the whole text).

    Chunks start `chunk_size` characters apart and overlap by `overlap` characters; neither affects
    the result. Texts of at most `chunk_size` bytes are counted whole by the task that reads them.
    Null and empty texts have no tokens. The pre-tokenizer pattern must not use lookbehind.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = Encoder(prepare_for_corpus(docs.sparkSession), tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        bounds = (
            encoder.encode(texts[rows])[1]
            for rows in arrays.slice_by_bytes(texts, BATCH_BYTES)
        )
        return pa.array(
            np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
        )

    texts = docs.select(*doc_key(), text_bytes())
    n_bytes = F.octet_length("text").cast("long")
    is_long = n_bytes > chunk_size
    chunked_counts = _count_tokens_chunked(
        texts.where(is_long), encoder, chunk_size, overlap
    )
    short_text = F.when(is_long, F.lit(b"")).otherwise(F.col("text"))
    direct_counts = texts.select(
        *DOC_KEY,
        n_bytes.alias("n_bytes"),
        count_tokens_udf(short_text).alias("unspliced"),
    )
    return join_on_doc_key(direct_counts, chunked_counts, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_tokens", "unspliced").alias("n_tokens")
    )


def _count_tokens_chunked(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    """Return `DOC_KEY` and `n_tokens` per distinct text, growing the overlap until all chunks align."""
    completed, pending = [], texts
    while True:
        counts = materialize(
            _merge_chunk_counts(_encode_chunks(pending, encoder, stride, overlap))
        )
        completed.append(counts.where(F.col("n_tokens").isNotNull()))
        failed = counts.where(F.col("n_tokens").isNull()).select(*DOC_KEY)
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        pending = join_on_doc_key(texts, materialize(failed), "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, 4 * overlap)


def _encode_chunks(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    """Return one row per chunk. `head` and `tail` map word boundaries in its overlaps to token offsets."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            row_indices, starts, chunks = [], [], []
            for row_index, data in enumerate(batch["text"].to_pylist()):
                text = data.decode(errors="replace")
                for start in range(0, max(len(text) - overlap, 1), stride):
                    row_indices.append(row_index)
                    starts.append(start)
                    chunks.append(text[start : start + stride + overlap])
            keys = batch.select(DOC_KEY).take(row_indices)
            yield pa.record_batch(
                [*keys.columns, starts, chunks], [*DOC_KEY, "start", "text"]
            )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundary_map_type = pa.map_(pa.int64(), pa.int64())
        for batch in arrays.split_batches(batches):
            chunks = zip(batch["text"].to_pylist(), batch["start"].to_pylist())
            n_tokens, heads, tails = zip(
                *(
                    _encode_chunk(encoder.tokenizer, *chunk, stride, overlap)
                    for chunk in chunks
                )
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_tokens", pa.array(n_tokens, pa.int64()))
                .append_column("head", pa.array(heads, boundary_map_type))
                .append_column("tail", pa.array(tails, boundary_map_type))
            )

    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        texts.mapInArrow(split_into_chunks, _CHUNKS_SCHEMA)
        .distinct()
        .repartition(n_partitions, *DOC_KEY, "start")
    )
    return chunks.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _encode_chunk(
    tokenizer: Tokenizer, text: str, start: int, stride: int, overlap: int
) -> tuple:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    # The chunk's first word may be a fragment, and its last boundaries may be truncation artifacts.
    token_offsets = np.flatnonzero(np.diff(encoding.word_ids)) + 1
    char_offsets = np.array(
        [token_start for token_start, _ in encoding.offsets], np.int64
    )[token_offsets]
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOK_AHEAD + max(
        (len(token.content) for token in special_tokens), default=0
    )
    overlap_masks = char_offsets < overlap, (char_offsets >= stride) & (
        char_offsets <= len(text) - margin
    )
    boundaries = (
        list(zip((start + char_offsets[mask]).tolist(), token_offsets[mask].tolist()))
        for mask in overlap_masks
    )
    return len(encoding), *boundaries


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Merge adjacent chunks at their first shared boundary. `n_tokens` is null if any pair has none."""
    next_head = F.lead("head").over(Window.partitionBy(*DOC_KEY).orderBy("start"))
    shared_boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    net_tokens = F.try_element_at("tail", shared_boundary) - F.try_element_at(
        "next_head", shared_boundary
    )
    contribution = F.when(F.col("next_head").isNull(), F.col("n_tokens")).otherwise(
        net_tokens
    )
    return (
        chunks.withColumn("next_head", next_head)
        .select(*DOC_KEY, contribution.alias("share"))
        .groupBy(*DOC_KEY)
        .agg(F.when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"))
    )
