"""Test token IDs, token counts and sequence packing against full-text tokenization."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from quotemill.llm.packing import (
    WORD_BUCKETS,
    Bm25Index,
    assemble_sequences,
    fill_windows,
    pack_documents,
)
from quotemill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.comparison import tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

# Synthetic fragments that trigger context-dependent tokenization.
FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\x0b\x1c\x85\xa0 　'sΣİé́.!1一\U0001f600",
    "'ll",
    "the",
    "The",
    "2024",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "|>",
    "J\N{COMBINING CARON}",
    "×",
    "$",
    "Жук",
]


def generate_random_texts(seed: int, count: int, max_fragments: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "adds a space"]
)
def test_cached_word_encoding_matches_full_text_tokenization(spark, tmp_path, name):
    path = resolve_tokenizer_path(name)
    if name == "adds a space":
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    encoder = Encoder(spark, path)
    assert sum(encoder.shortcuts) == {COUNTING_TOKENIZER: 2, PACKING_TOKENIZER: 3}.get(
        name, 0
    )
    for texts in (
        generate_random_texts(1, 400, 30),
        generate_random_texts(2, 400, 30),
        EDGE_CASE_TEXTS[1:],
        [""],
    ):
        ids, bounds = encoder.encode(as_bytes(*texts))
        assert [
            part.tolist() for part in np.split(ids, bounds[1:-1])
        ] == reference_token_ids(path, texts)


def test_chunked_token_counts_are_exact_when_overlap_must_grow():
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    texts = [
        *generate_random_texts(3, 150, 200),
        *EDGE_CASE_TEXTS,
        " " * 700 + "x",
        "<|endoftext|>" * 40,
    ]
    counts = count_tokens(documents(texts), path, chunk_size=40, overlap=24)
    assert tuples(counts, "doc_id", "n_tokens") == list(
        enumerate(map(len, reference_token_ids(path, texts)))
    )


def test_packed_sequences_are_full_and_round_trip():
    rng = Random(5)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    seq_len = 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(90)) for _ in range(60)),
    ]
    texts += ["a third of all rows"] * 40

    def pack(n_partitions: int):
        docs = documents(texts).repartition(n_partitions)
        return pack_documents(
            docs, path, end_id=1, sequence_length=seq_len, shard_bytes=4000
        )

    pieces = tuples(pack(1))
    assert tuples(pack(3)) == pieces
    by_doc = groupby(pieces, lambda piece: piece[0])
    unpacked = [
        np.frombuffer(b"".join(p[-1] for p in group), "<u4").tolist()
        for _, group in by_doc
    ]
    assert unpacked == [[*ids, 1] for ids in reference_token_ids(path, texts)]
    assert len({piece[4] >> 32 for piece in pieces if piece[0] >= len(texts) - 40}) > 1

    sequences = {
        row[0]: row[1:] for row in tuples(assemble_sequences(pack(2), 7, seq_len))
    }
    for _, _, length, _, sequence_id, offset, ids in pieces:
        assert sequences[sequence_id][0][4 * offset : 4 * (offset + length)] == ids
    for sequence_id, (ids, _, lengths) in sequences.items():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            seq_len - sum(lengths)
        )
        assert sum(lengths) == seq_len or sequence_id + 1 not in sequences


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    docs = spark.range(600).selectExpr("7 AS doc_id", "'the same row' AS text")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1, shard_bytes=20_000
    )
    docs_per_shard = Counter(
        n >> 32 for (n,) in tuples(pieces.where("start = 0"), "sequence_id")
    )
    assert docs_per_shard.total() == 600 and max(docs_per_shard.values()) < 150


def test_packing_groups_documents_by_topic():
    rng = Random(6)
    topics = [[f"topic{topic}word{n}" for n in range(12)] for topic in range(5)]
    texts = [" ".join(["the", *rng.sample(topics[n % 5], 8)]) for n in range(100)]
    pieces = pack_documents(
        documents(texts), resolve_tokenizer_path(PACKING_TOKENIZER), 1, 128
    )
    topic_order = [
        doc_id % 5 for *_, doc_id in tuples(pieces, "sequence_id", "offset", "doc_id")
    ]
    # A random order would change topic about 80 times.
    assert len(list(groupby(topic_order))) <= 10


def test_fill_windows_matches_brute_force_greedy_order():
    rng, seq_len = Random(7), 300
    texts = [generate_text(rng, n) for n in rng.sample(range(20, 200), 120)]
    counts = [Counter(text.split()) for text in texts]
    lengths = [tf.total() for tf in counts]

    def score(query_doc: int, doc: int) -> float:
        norm = 1.2 * (0.25 + 0.75 * lengths[doc] / 100)
        return sum(
            2.2 * counts[doc][word] / (counts[doc][word] + norm)
            for word in counts[query_doc]
        )

    expected, query_doc, n_packed_tokens = [], 0, 0
    while remaining := [doc for doc in range(len(texts)) if doc not in expected]:
        expected.append(
            doc := (
                max(remaining, key=lambda doc: score(query_doc, doc)) if expected else 0
            )
        )
        if n_packed_tokens % seq_len + lengths[doc] >= seq_len or not score(
            query_doc, doc
        ):
            query_doc = doc
        n_packed_tokens += lengths[doc]
    index = Bm25Index(as_bytes(*texts), np.ones(WORD_BUCKETS), mean_terms=100)
    assert [
        doc for doc, start, *_ in fill_windows(index, lengths, seq_len) if not start
    ] == expected
