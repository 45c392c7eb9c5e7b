"""Test corpus queries on edge-case, empty and sample tables, against reference SQL if available."""

import zlib
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.statements import load_statement
from quotemill.llm.tokenizing import resolve_tokenizer_path
from quotemill.sources.parquet import table_path
from tests.comparison import assert_same_table

STATED = [
    "language_model_scores",
    "near_duplicates",
    "repeated_passages",
    "quality_verdicts",
    "benchmark_overlap",
    "license_labels",
    "periodic_runs",
    "exact_duplicates",
]
PER_ROW = [*STATED, "quality_scores", "languages", "token_counts"]


@pytest.fixture(
    scope="module",
    params=[
        "awkward_dir",
        "empty_dir",
        pytest.param("small_data", marks=pytest.mark.slow),
    ],
)
def data_dir(request, tokenizer_dir) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the queries concurrently, since each is too small to use all cores on its own."""

    def run_query(name: str) -> pa.Table:
        return getattr(queries, name)(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(run_query, n)
        for n in [*PER_ROW, "packed_pieces", "benchmark_neighbours"]
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple[int | None, str]]:
    rows = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


@pytest.mark.parametrize("name", [*STATED, "benchmark_neighbours"])
def test_query_matches_reference_sql(name, data_dir, results):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    actual = results[name].result()
    is_partial = load_statement(name).startswith("-- Without")
    assert_same_table(
        actual.select(expected.column_names) if is_partial else actual, expected
    )


@pytest.mark.parametrize("name", PER_ROW)
def test_returns_one_row_per_input_row(name, results, texts):
    ids = results[name].result()["doc_id"].to_pylist()
    assert Counter(ids) == Counter(doc_id for doc_id, _ in texts)


@pytest.mark.parametrize("name", ["license_labels", "quality_scores", "languages"])
def test_scores_lie_between_zero_and_one(name, results):
    assert all(0 <= score <= 1 for score in results[name].result()["score"].to_pylist())


def test_token_counts_match_reference_tokenizer(results, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) for _, text in texts
    ]
    expected = [
        (i, len(text.encode()), n, n > 512) for (i, text), n in zip(texts, counts)
    ]
    actual = [
        tuple(row.values()) for row in results["token_counts"].result().to_pylist()
    ]
    assert Counter(actual) == Counter(expected)


def test_piece_checksums_match_reference_token_ids(results, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encoded = {}
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        encoded.setdefault(doc_id, []).append(
            b"".join(n.to_bytes(4, "little") for n in ids)
        )
    pieces = results["packed_pieces"].result().to_pylist()
    for piece in pieces:
        span = slice(4 * piece["start"], 4 * (piece["start"] + piece["length"]))
        candidates = [
            (len(ids) // 4, zlib.crc32(ids[span])) for ids in encoded[piece["doc_id"]]
        ]
        assert (piece["doc_tokens"], piece["ids_crc32"]) in candidates
    n_bytes = sum(len(ids) for versions in encoded.values() for ids in versions)
    assert 4 * sum(piece["length"] for piece in pieces) == n_bytes
