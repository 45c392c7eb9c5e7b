from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import arrays, recompression, substring_dedup
from quotemill.llm.recompression import parse_windows
from quotemill.llm.substring_dedup import remove_duplicate_substrings
from tests.comparison import tuples
from tests.llm.corpus import documents, apply_random_edits

# A small vocabulary with frequent runs and short periods triggers merges across window boundaries.
SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=4), st.integers(1, 6)),
    max_size=8,
).map(
    lambda segments: [
        word for pattern, repeats in segments for word in pattern * repeats
    ]
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(SEQUENCES.filter(len), SEQUENCES, SEQUENCES)
def test_anchor_and_content_hash_are_independent_of_context(window, prefix, suffix):
    def parse(words: list[int]) -> list:
        return parse_windows(
            arrays.mix64(np.array(words, np.uint64)), len(window)
        ).T.tolist()

    words, (expected,) = prefix + window + suffix, parse(window)
    assert parse(words)[len(prefix)] == expected
    for pos, (_, content_hash) in enumerate(parse(words)):
        assert (content_hash == expected[1]) == (
            words[pos : pos + len(window)] == window
        )


def test_anchors_are_long_and_shared_by_many_windows(monkeypatch):
    words = arrays.mix64(np.random.default_rng(0).zipf(1.2, 20_000).astype(np.uint64))
    anchors, content_hashes = parse_windows(words, 50)
    assert len(arrays.run_bounds(anchors)) < len(words) / 8
    assert np.median(anchors >> 56) >= 10
    monkeypatch.setattr(recompression, "_WINDOWS_PER_BLOCK", 999)
    assert np.array_equal(parse_windows(words, 50), [anchors, content_hashes])


def test_removed_spans_match_brute_force():
    rng, width = Random(2), 12
    bases = [" ".join(rng.choices("abc"[:n], k=70)) for n in (1, 2, 2, 3)]
    texts = [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(9)) for _ in range(120)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(120)]
    seen, expected = set(), []
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(width)
        }
        seen.update(windows)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append((doc_id, " ".join(remaining_words), len(removed)))
    deduplicated = remove_duplicate_substrings(documents(texts).repartition(3), width)
    assert tuples(deduplicated, "doc_id", "text", "n_removed") == expected


def test_preserves_whitespace_in_remaining_text():
    texts = ["a b c a b c", " x\n\na\tb c  y\n", "z  a b c\n", " a b c ", "A b c", None]
    assert [
        row[1:]
        for row in tuples(remove_duplicate_substrings(documents(texts), width=3))
    ] == [
        ("a b c a b c", 0, []),
        (" x\n\ny\n", 3, [{"first_word": 1, "n_words": 3}]),
        ("z", 3, [{"first_word": 1, "n_words": 3}]),
        ("", 3, [{"first_word": 0, "n_words": 3}]),
        ("A b c", 0, []),
        (None, 0, []),
    ]


def test_templated_text_does_not_cause_window_fan_out(monkeypatch):
    """All lines share the same anchors, so a per-anchor list would be replicated for every line."""
    template = " ".join(f"field{n}" for n in range(40))
    logs = [
        " ".join(f"{template} {doc_id}-{n}" for n in range(500)) for doc_id in range(2)
    ]
    original_not_owned = substring_dedup._not_owned

    def not_owned_spy(batches):
        batches = list(batches)
        assert sum(len(batch["own"].flatten()) for batch in batches) <= 2 * 41 * 500
        return original_not_owned(batches)

    monkeypatch.setattr(substring_dedup, "_not_owned", not_owned_spy)
    docs = documents([*logs, " ".join(logs[1].split()[5:70])])
    assert tuples(
        substring_dedup.remove_duplicate_substrings(docs), "doc_id", "n_removed"
    ) == [
        (0, 0),
        (1, 0),
        (2, 65),
    ]
