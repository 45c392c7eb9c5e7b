"""Test longest common extensions (LCE) and periodic runs against brute force on synthetic text."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import periodic_runs
from quotemill.llm.difference_cover import COVER, MODULUS, LceIndex
from quotemill.llm.periodic_runs import collapse_runs, find_runs
from tests.builders import table
from tests.comparison import tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_runs(
    words: list[bytes], min_length: int, min_repeats: int
) -> list[tuple]:
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period < len(words) and words[pos] == words[pos + period]:
                continue
            run = words[start : pos + period]
            if len(run) >= max(min_length, min_repeats * period):
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start = pos + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def fibonacci_words(n_words: int) -> str:
    """Return a space-separated Fibonacci word, a worst case for nested and overlapping runs."""
    previous, current = "a", "ab"
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 50)),
        max_size=4,
    )
)
def test_lce_lengths_match_brute_force(segments):
    symbols = np.array(
        [s for pattern, repeats in segments for s in pattern * repeats] + [256],
        np.int32,
    )
    expected = np.zeros((len(symbols) + 1,) * 2, int)
    for pos in reversed(range(len(symbols))):
        expected[pos, :-1] = (symbols == symbols[pos]) * (1 + expected[pos + 1, 1:])
    first, second = np.nonzero(~np.eye(len(symbols), dtype=bool))
    assert np.array_equal(
        LceIndex(symbols).length(first, second), expected[first, second]
    )


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (1, 2), (7, 4)])
def test_runs_match_brute_force(min_length, min_repeats, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PROBES_PER_STEP", 500)
    rng = Random(min_length)
    texts = [
        *EDGE_CASE_TEXTS,
        fibonacci_words(400),
        "la " * 23,
        "la " * 24,
        ("a " * 30 + "b ") * 3,
    ]
    for _ in range(40):
        patterns = [
            generate_text(rng, rng.choice([1, 2, 3, 8, 9, 31, 40])) + " "
            for _ in range(3)
        ]
        texts.append(
            "".join(pattern * rng.randint(1, 9) for pattern in patterns)[
                rng.randrange(9) :
            ]
        )
    rows = tuples(find_runs(documents(texts).coalesce(2), min_length, min_repeats))
    for text, (_, n_words, runs, n_dropped, collapsed) in zip(texts, rows, strict=True):
        words = (text or "").encode().split()
        expected = brute_force_runs(words, min_length, min_repeats)
        dropped = {
            pos
            for start, n, period in expected
            for pos in range(start + period, start + n)
        }
        assert [tuple(run.values()) for run in runs] == expected
        assert (n_words, n_dropped) == (len(words), len(dropped))
        assert (collapsed or "").encode().split() == [
            w for i, w in enumerate(words) if i not in dropped
        ]
        assert dropped or collapsed == text


def test_finds_long_period_at_end_of_large_text():
    prefix = " ".join(f"s{n}" for n in range(300_000))
    pattern = "".join(f" w{n}" for n in range(100_000))
    ((_, _, runs, _, collapsed),) = tuples(
        find_runs(documents([prefix + pattern * 3 + " w0" + " z" * 999]))
    )
    assert [tuple(run.values()) for run in runs] == [
        (300_000, 300_001, 100_000),
        (600_001, 999, 1),
    ]
    assert collapsed == f"{prefix}{pattern} z"


def test_collapse_runs_preserves_whitespace_other_columns_and_duplicate_rows():
    periodic_row = (None, "go\n\n" + "on and " * 15 + "\tstop\n", "mine", 7)
    docs = table(
        "doc_id bigint, text string, runs string, row int", [periodic_row, periodic_row]
    )
    assert (
        tuples(collapse_runs(docs)) == [(None, "go\n\non and \tstop\n", "mine", 7)] * 2
    )
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, min_repeats=1)
