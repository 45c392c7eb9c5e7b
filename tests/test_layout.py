"""Tests for Hilbert clustering, using Parquet statistics and Spark scan metrics on synthetic quotes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.jobs.layout import (
    compute_lookup_costs,
    update_curve_layout,
    write_curve_clustered,
)
from quotemill.operators.curve import with_hilbert_index
from quotemill.sinks.warehouse import Warehouse
from tests import builders
from tests.builders import START, at
from tests.comparison import assert_same_rows, tuples
from tests.stops import run_with_injected_crashes, unreadable

N_QUOTES, GROUP_ROWS = 100_000, 200


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("layout")


@pytest.fixture(scope="module")
def stored(spark, root) -> DataFrame:
    """Write two weeks of clustered quotes. A third share one price; a few prices are null or outliers."""
    quotes_df = spark.range(N_QUOTES).selectExpr(
        "id AS seq",
        "'A' AS instrument",
        f"timestamp_seconds({START.timestamp():.0f} + 12 * id) AS ts",
        "1D AS buy",
        "CASE WHEN id % 3 = 0 THEN 500 WHEN id % 997 = 0 THEN 1e300 WHEN id % 991 = 0 THEN -1 "
        "WHEN id % 983 > 0 THEN exp(pmod(hash(id), 9000) / 1000) END AS sell",
    )
    return write_curve_clustered(quotes_df, Warehouse(spark, str(root)), GROUP_ROWS)


def count_scanned_rows(df: DataFrame) -> int:
    assert df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    grid = spark.range(32 * 32).selectExpr("int(id DIV 32) AS x", "int(id % 32) AS y")
    cells = tuples(with_hilbert_index(grid, "x", "y", 5, "place"), "place", "x", "y")
    assert [index for index, _, _ in cells] == list(range(32 * 32))
    assert {abs(a[1] - b[1]) + abs(a[2] - b[2]) for a, b in zip(cells, cells[1:])} == {
        1
    }


def test_data_skipping_for_time_price_and_combined_filters(stored):
    time_filter = F.col("ts").between(at(5, 10), at(5, 11))
    price_filter = F.col("sell").between(100, 110)
    assert stored.count() == N_QUOTES
    assert count_scanned_rows(stored.where(time_filter)) < N_QUOTES / 10
    assert count_scanned_rows(stored.where(price_filter)) < N_QUOTES / 10
    assert count_scanned_rows(stored.where(time_filter & price_filter)) < N_QUOTES / 100


def test_incremental_clustering_preserves_data_skipping_after_price_drift(
    stored, warehouse
):
    quotes_table = warehouse.ensure_table("quotes")
    quotes_table.append(builders.quotes(("A", at(-30), 0.1, 0.2)))
    update_curve_layout(warehouse)
    old_files = list(Path(warehouse.root).rglob("*.parquet"))
    quotes_table.append(stored)
    with unreadable(old_files):
        clustered_df, _ = run_with_injected_crashes(
            lambda: update_curve_layout(warehouse, GROUP_ROWS)
        )
    assert_same_rows(update_curve_layout(warehouse), quotes_table.read())
    assert (
        count_scanned_rows(
            clustered_df.where(F.col("ts").between(at(5, 10), at(5, 11)))
        )
        < N_QUOTES / 10
    )
    assert (
        count_scanned_rows(clustered_df.where(F.col("sell").between(100, 110)))
        < N_QUOTES / 10
    )


def test_update_after_rewriting_either_table_creates_no_duplicates(warehouse):
    quotes_table = warehouse.ensure_table("quotes")
    quotes_df = builders.quotes(*[("A", at(), 1.0, 2.0)] * 2)
    quotes_table.append(quotes_df.where("seq = 1"))
    update_curve_layout(warehouse)
    quotes_table.append(quotes_df.where("seq = 2"))
    write_curve_clustered(quotes_table.read(), warehouse)
    assert tuples(update_curve_layout(warehouse), "seq") == [(1,), (2,)]
    quotes_table.replace(quotes_df.where("seq = 2"))
    assert tuples(update_curve_layout(warehouse), "seq") == [(2,)]


def test_lookup_costs_match_parquet_statistics(stored, root):
    footers = [pq.read_metadata(path) for path in root.rglob("*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert max(group.num_rows for group in row_groups) == GROUP_ROWS
    ts_stats = [group.column(2).statistics for group in row_groups]
    hour_ranges = [
        (stats.min.timestamp() // 3600, stats.max.timestamp() // 3600)
        for stats in ts_stats
    ]
    for lookup, cell, n_quotes, n_read, n_groups in tuples(
        compute_lookup_costs(stored)
    ):
        assert n_groups == len(row_groups)
        assert n_quotes / GROUP_ROWS <= n_read < n_quotes / GROUP_ROWS + n_groups / 8
        assert lookup == "price" or n_read == sum(
            min_hour <= cell <= max_hour for min_hour, max_hour in hour_ranges
        )
