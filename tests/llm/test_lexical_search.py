"""Test the K²-treap against a dense grid, and search against brute-force BM25 on synthetic text."""

import math
import re
from collections import Counter
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from quotemill.llm import arrays, lexical_search
from quotemill.llm.k2_treap import Treap, pack_treap
from quotemill.llm.lexical_search import LexicalIndex, Bm25Params, build_index, search
from tests.builders import table
from tests.comparison import tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ITEMS = "item_id bigint, text string"


def build_treap(grid: np.ndarray) -> Treap:
    return Treap(pack_treap(*np.nonzero(grid), grid[grid > 0]))


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_ranking(
    docs: list[tuple], query: str, scoring: Bm25Params
) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    doc_freqs = Counter(term for _, tf in counts for term in tf)
    n_docs = len(counts)
    total_terms = sum(tf.total() for _, tf in counts)
    hits = []
    for doc_id, tf in counts:
        norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * tf.total() * n_docs // total_terms
        )
        score = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + scoring.k1_tenths * norm))
            for term in tf.keys() & terms(query)
        )
        hits += [(doc_id, score)] * (score > 0)
    return sorted(hits, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))


@pytest.mark.parametrize("shape", [(1, 1), (1, 40), (300, 1), (33, 65), (700, 130)])
def test_treap_round_trips_points_and_finds_top_columns(shape):
    rng = np.random.default_rng(sum(shape))
    grid = rng.integers(1, 6, shape) * (rng.random(shape) < 0.2)
    grid[-1, -1] = 2**31 - 1
    treap = build_treap(grid)
    restored = np.zeros_like(grid)
    restored[treap.rows, treap.columns] = treap.weights
    assert np.array_equal(restored, grid) and len(treap.rows) == np.count_nonzero(grid)

    queries = [rng.permutation(shape[0])[:n] for n in (1, 0, 4, 30, 30)]
    rows = np.concatenate(queries)
    bounds = arrays.lengths_to_bounds([len(query) for query in queries])
    factors = rng.integers(1, 9, len(rows))
    min_scores = np.array([1, 1, 1, 1, 130])
    expected = []
    for query_id, span in enumerate(map(slice, bounds, bounds[1:])):
        scores = factors[span] @ grid[rows[span]]
        cutoff = max(min_scores[query_id], np.sort(np.append([0] * 5, scores))[-5])
        expected += [
            (query_id, column, scores[column])
            for column in np.flatnonzero(scores >= cutoff)
        ]
    assert (
        list(zip(*treap.top_columns(rows, factors, bounds, 5, min_scores))) == expected
    )


def test_treap_traversal_prunes_most_cells(monkeypatch):
    rng = np.random.default_rng(0)
    grid = np.zeros((8193, 4096), np.int64)
    grid[::4096] = rng.integers(1, 100, (3, 4096))
    grid[0, [5, 3000]] = 10_000
    treap = build_treap(grid)
    visit_counts = []
    original_descend = Treap._descend

    def descend_spy(self, ranges, *args):
        visit_counts.append(len(ranges.cell))
        return original_descend(self, ranges, *args)

    monkeypatch.setattr(Treap, "_descend", descend_spy)
    rows = np.array([0, 4096, 8192])
    ones = np.ones(3, np.int64)
    assert treap.top_columns(rows, ones, np.array([0, 3]), 2, ones[:1])[1].tolist() == [
        5,
        3000,
    ]
    assert sum(visit_counts) < np.count_nonzero(grid) / 50


@pytest.mark.parametrize(
    "scoring", [Bm25Params(), Bm25Params(k1_tenths=12, b_percent=100)]
)
def test_ranking_across_shards_and_blocks_matches_brute_force(
    spark, scoring, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 70)
    monkeypatch.setattr(lexical_search, "DESCENT_CELLS", 400)
    rng = Random(3)
    texts = [
        generate_text(rng, rng.randrange(1, 60)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [texts[0]] * 30
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [docs[1], (None, texts[1]), (None, texts[1])]
    items = {None: texts[1], 1: texts[0], 2: "ONE é É one", 3: None, 4: "unheard-of"}
    items |= {n: generate_text(rng, n) for n in range(5, 12)}
    corpus = table("doc_id bigint, text string", docs).repartition(3)
    build_index(corpus, str(tmp_path / "index"), scoring, shard_bytes=5000)
    index = LexicalIndex.open(spark, str(tmp_path / "index"))
    assert index.shards.count() > 9

    for func_name in ("_term_weights", "_search_block"):
        monkeypatch.setattr(
            lexical_search, func_name, Mock(wraps=getattr(lexical_search, func_name))
        )
    hits = search(
        index, table(ITEMS, [*items.items(), (5, items[5]), (4, "tock")]), k=7
    )
    assert (
        lexical_search._term_weights.call_count
        == 1
        < lexical_search._search_block.call_count
    )
    items[4] += " tock"
    expected = [
        (item_id, rank, *hit)
        for item_id, query in items.items()
        for rank, hit in enumerate(brute_force_ranking(docs, query, scoring)[:7], 1)
    ]
    assert tuples(hits) == expected


def test_later_waves_prune_hits_but_keep_ties_at_score_threshold(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexical_search, "WAVE_GROWTH", 2)
    rng = Random(9)
    n_files = 5 * spark.sparkContext.defaultParallelism
    texts = (
        [generate_text(rng, 30) for _ in range(20 * n_files)]
        + ["tied copies"] * n_files
        + ["lone"]
    )
    docs = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    path = str(tmp_path / "index")
    build_index(table("doc_id bigint, text string", docs).repartition(n_files), path)
    # Use a small split size so that each index file is read by a separate task.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    index = LexicalIndex.open(session, path)
    assert len(index.waves()) == 3
    assert sum(wave.rdd.getNumPartitions() for wave in index.waves()) == n_files

    n_emitted = spark.sparkContext.accumulator(0)
    original_best_of_shards = lexical_search._best_of_shards

    def best_of_shards_spy(*args):
        for hits in original_best_of_shards(*args):
            n_emitted.add(len(hits))
            yield hits

    monkeypatch.setattr(lexical_search, "_best_of_shards", best_of_shards_spy)
    items = list(enumerate(["tied", "lone", *texts[:10]]))
    assert tuples(search(index, session.createDataFrame(items, ITEMS), k=5)) == [
        (item_id, rank, *hit)
        for item_id, query in items
        for rank, hit in enumerate(
            brute_force_ranking(docs, query, Bm25Params())[:5], 1
        )
    ]
    assert n_emitted.value < 0.7 * n_files * 10 * 5


def test_large_documents_and_queries_are_not_truncated(tmp_path):
    filler = " ".join(f"w{n}" for n in range(600_000))
    index = build_index(
        documents([f"{filler} needle", "hay", "more"]), str(tmp_path / "index")
    )
    items = table(
        ITEMS, [(1, "needle"), (2, f"{filler[:400_000].replace('w', 'v')} hay")]
    )
    assert tuples(search(index, items), "item_id", "doc_id") == [(1, 0), (2, 1)]
