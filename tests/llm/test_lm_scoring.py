import math
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.llm import lm_scoring
from tests.comparison import tuples
from tests.llm.corpus import as_bytes, documents, generate_text


def byte_ngrams(text: str, depth: int) -> list[tuple[bytes, int]]:
    """Return (context, byte) for each byte and the end marker, with the context reversed."""
    data = b"\xff" * depth + text.encode().lower() + b"\xff"
    return [
        (data[pos - depth : pos][::-1], data[pos]) for pos in range(depth, len(data))
    ]


def log_weighted(events: list[tuple[bytes, int]]) -> float:
    """Compute the reference context tree weighting log probability of (context, bit) events."""
    counts, log_kt = [0, 0], 0.0
    for _, bit in events:
        log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
    children = {}
    for context, bit in events:
        if context:
            children.setdefault(context[0], []).append((context[1:], bit))
    if not children:
        return log_kt
    log_children = sum(map(log_weighted, children.values()))
    return math.log(0.5 * math.exp(log_kt) + 0.5 * math.exp(log_children))


def brute_force_score(text: str, train_texts: list[str], depth: int) -> float:
    trees = {}
    for context, byte in (
        ngram for sample in train_texts for ngram in byte_ngrams(sample, depth)
    ):
        for pos, bit in enumerate(bits := f"{byte:08b}"):
            trees.setdefault(bits[:pos], []).append((context, int(bit)))
    log_prob = 0.0
    for context, byte in byte_ngrams(text, depth):
        for pos, bit in enumerate(bits := f"{byte:08b}"):
            events = trees.get(bits[:pos], [])
            log_prob += log_weighted([*events, (context, int(bit))]) - log_weighted(
                events
            )
    return log_prob / math.log(10)


@pytest.mark.parametrize("depth, head_size", [(4, 12), (2, 0)])
def test_scores_match_brute_force_regardless_of_broadcast_size(depth, head_size):
    train_texts = ["abab abba Abab", "baa baa é", "", "abab abba Abab"]
    texts = [*train_texts, "abba baab", "zz\n", None]
    scores = lm_scoring.score_documents(
        documents(texts), F.col("doc_id") < 4, depth, head_size
    )
    rows = tuples(
        scores, "doc_id", "score", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    expected = [brute_force_score(text or "", train_texts, depth) for text in texts]
    assert [row[1] for row in rows] == pytest.approx(expected)
    assert rows[4][2:] == (3, 2, 13, pytest.approx(math.log10(3 * 1 * 5 / 19**3)))


def test_untrained_model_scores_eight_bits_per_byte():
    scores = lm_scoring.score_documents(documents(["any text", None]), F.lit(None))
    assert tuples(scores, "bits_per_byte", "n_known") == [(pytest.approx(8), 0)] * 2


def test_held_out_text_has_fewer_bits_per_byte_than_foreign_text():
    rng = Random(1)
    texts = [
        generate_text(rng, 200, "br"),
        *(generate_text(rng, 200) for _ in range(30)),
    ]
    scores = lm_scoring.score_documents(documents(texts), F.col("doc_id") > 1)
    (_, foreign_bpb), (_, held_out_bpb), *_ = tuples(scores, "doc_id", "bits_per_byte")
    assert held_out_bpb < 2 and foreign_bpb > 6


def test_ngrams_are_independent_of_block_boundaries(monkeypatch):
    def collect_ngram_keys() -> list[int]:
        blocks = lm_scoring._iter_gram_blocks(
            as_bytes("abcdefghij", "", "k", "lmnop"), 4
        )
        return [key for block, _ in blocks for key in block.tolist()]

    expected = collect_ngram_keys()
    monkeypatch.setattr(lm_scoring, "_GRAM_BLOCK", 3)
    assert collect_ngram_keys() == expected
