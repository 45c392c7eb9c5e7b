from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import jaccard_join, shingle_sets
from quotemill.llm.documents import prepare_for_corpus
from tests.comparison import tuples
from tests.llm.corpus import as_bytes, documents, apply_random_edits, generate_text


def brute_force_jaccard_components(
    texts: list[str], width: int, percent: int
) -> list[tuple]:
    sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        for words in map(str.split, texts)
    ]
    labels = list(range(len(sets)))
    for (i, x), (j, y) in combinations(enumerate(sets), 2):
        if labels[i] != labels[j] and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(zip(range(len(sets)), map(len, sets), labels))


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 70)])
def test_connected_components_match_brute_force(monkeypatch, width, percent):
    monkeypatch.setattr(shingle_sets, "HOT_COUNT", 20)
    rng = Random(3)
    bases = [generate_text(rng, n) for n in (12, 60, 100)]
    texts = [apply_random_edits(rng, base, rng.randint(1, 5)) for base in bases * 40]
    letters = "abcdefghijklmnopqr"
    texts += [" ".join(rng.sample(letters, rng.randint(1, 9))) for _ in range(99)]
    chain = [generate_text(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = rng.sample(texts + chain + texts[:9], len(texts) + len(chain) + 9)
    groups = jaccard_join.find_near_duplicate_groups(
        documents(texts).repartition(3), width, percent
    )
    assert tuples(groups) == brute_force_jaccard_components(texts, width, percent)


def test_each_similar_pair_of_distinct_sets_is_returned_once():
    rng = Random(5)
    sets = [
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(150)
    ]
    pairs, members = jaccard_join.find_similar_pairs(
        documents(map(" ".join, sets)), width=1
    )
    sets_by_id = {set_id: sets[doc_id] for doc_id, set_id in tuples(members)}
    assert len(sets_by_id) == len(set(sets))
    assert tuples(pairs) == [
        (i, j, len(x & y) / len(x | y))
        for (i, x), (j, y) in combinations(sorted(sets_by_id.items()), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]


def test_similarity_threshold_is_inclusive():
    texts = ["a b c d e f g h i", "A b c d e f g h", "q r s t u v w x", "q r s t u v w"]
    groups = jaccard_join.find_near_duplicate_groups(documents(texts))
    assert tuples(groups) == [(0, 5, 0), (1, 4, 0), (2, 4, 2), (3, 3, 3)]


def test_large_near_duplicate_group_is_not_expanded_into_all_pairs(spark):
    prepare_for_corpus(spark)
    rng = Random(4)
    base = generate_text(rng, 200)
    docs = documents(f"{apply_random_edits(rng, base, 1)} copy{n}" for n in range(400))
    _, sets = shingle_sets.build_frequency_ordered_sets(docs, 5, 80)
    assert 399 <= jaccard_join._find_spanning_edges(sets, 80).count() < 5 * 400


@pytest.mark.parametrize(
    "texts",
    [
        [generate_text(Random(6), 900)] * 50,
        [f"every text starts like this {n}" for n in range(900)],
    ],
    ids=["one set", "one shingle"],
)
def test_salting_spreads_hot_shingles_across_shards(texts):
    tasks = ([pa.record_batch({"text": as_bytes(text)})] for text in texts)
    outputs = [
        entries for task in tasks for entries in shingle_sets._distinct_sets(task, 5)
    ]
    counts = pd.Series(
        np.concatenate([entries.shingle for entries in outputs])
    ).value_counts()
    hot_counts = counts[counts > 1]
    shards = (
        np.concatenate(
            [
                shingle_sets._salted_shard_keys(entries, hot_counts)
                for entries in outputs
            ]
        )
        % 32
    )
    assert np.bincount(shards).max() < 2 * len(shards) / 32


@settings(deadline=None, derandomize=True, database=None)
@given(*[st.sets(st.integers(0, 60), max_size=12)] * 2, st.integers(50, 100))
def test_suffix_filter_has_no_false_negatives(x_missing, y_missing, percent):
    x, y = (set(range(61)) - missing for missing in (x_missing, y_missing))
    pair_args = np.array(sorted(x)), len(x), np.array(sorted(y)), len(y)
    expected = (
        len(x & y) / len(x | y) if 100 * len(x & y) >= percent * len(x | y) else None
    )
    assert jaccard_join.jaccard_similarity(*pair_args, percent) == expected
