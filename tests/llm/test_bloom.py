import pytest

from quotemill.llm import bloom
from quotemill.llm.documents import join_findings
from tests.builders import table
from tests.comparison import tuples


@pytest.mark.parametrize(
    "n_cells, most_others", [(1, 49_000), (200, 1_000), (1 << 21, 5)]
)
def test_no_false_negatives_and_more_cells_reduce_false_positives(
    spark, monkeypatch, n_cells, most_others
):
    monkeypatch.setattr(bloom, "MAX_CELLS", n_cells)
    df = spark.range(-25_000, 25_000)
    keys_df = spark.range(-25_000, 25_000, 50)
    candidates = [
        n
        for (n,) in tuples(
            bloom.filter_possible_matches(df, keys_df.union(keys_df), "id")
        )
    ]
    assert [n for n in candidates if n % 50 == 0] == list(range(-25_000, 25_000, 50))
    assert len(candidates) - 1_000 <= most_others
    non_matches = [
        n for (n,) in tuples(bloom.filter_definite_non_matches(df, keys_df, "id"))
    ]
    assert sorted(candidates + non_matches) == list(range(-25_000, 25_000))


def test_empty_filter_matches_no_rows(spark):
    assert bloom.filter_possible_matches(
        spark.range(100), spark.range(0), "id"
    ).isEmpty()


@pytest.mark.parametrize("n_cells", [1, 1 << 21], ids=["full filter", "sparse filter"])
def test_join_findings_matches_null_safe_left_join(monkeypatch, n_cells):
    monkeypatch.setattr(bloom, "MAX_CELLS", n_cells)
    keys = [(doc_id, version) for doc_id in (None, *range(90)) for version in (0, 1)]
    findings = {key: n for n, key in enumerate(keys[::3])}
    rows = [(n, *key) for n, key in enumerate(keys + keys[:4])]
    joined_df = join_findings(
        table("n int, doc_id bigint, version int", rows),
        table(
            "doc_id bigint, version int, finding int",
            [(*key, n) for key, n in findings.items()],
        ),
    )
    assert tuples(joined_df, "n", "finding") == [
        (row[0], findings.get(row[1:])) for row in rows
    ]
