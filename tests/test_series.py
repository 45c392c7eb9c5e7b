"""Tests that sliced windows exactly match one window per series while avoiding partition skew."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import series
from quotemill.operators.mart import (
    drop_null_prices,
    rolling_volatility,
    series_metrics,
)
from quotemill.operators.rows import DAY_KEY, SERIES_KEY, TIME_ORDER
from quotemill.operators.series import (
    PRECEDING_ROWS,
    WHOLE_SERIES,
    RunningAggregate,
    Slicing,
)
from quotemill.operators.statistics import count_values, describe_counts
from tests.builders import at, table
from tests.comparison import assert_same_rows, tuples

pytestmark = pytest.mark.usefixtures("short_slices")


@pytest.fixture(scope="module")
def rows():
    """Two hot keys, one of them null, a third of all rows at one time, and many short series."""
    rng = Random(7)
    return table(
        schemas.QUOTES,
        [
            (
                seq,
                rng.choice(["HOT", "HOT", None, f"S{rng.randrange(200)}"]),
                rng.choice([at(), at(second=rng.randrange(-500, 500)), at(seq % 9)]),
                rng.choice([None, 1.0, 1.0, 1.0, 1.0]) if seq % 9 else 2.0,
                rng.choice([None, 5.0, round(rng.uniform(-10, 10), 2)]),
            )
            for seq in rng.sample(range(-(10**12), 10**12), 3000)
        ],
    )


@pytest.mark.parametrize("keys", [SERIES_KEY, []])
def test_bounded_windows_span_slice_boundaries(rows, keys):
    def build_columns(window):
        return {
            "far_back": F.lag("seq", 16).over(window),
            "ahead": F.lead("seq", 3).over(window),
            "around": F.sum("sell").over(window.rowsBetween(-4, 1)),
        }

    sliced_df = series.with_bounded_window(
        rows, keys, TIME_ORDER, build_columns, before=16, after=3
    )
    expected_df = rows.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*TIME_ORDER))
    )
    assert_same_rows(sliced_df, expected_df)


def test_wide_window_frame_matches_unsliced_window(spark):
    quotes_df = spark.range(4000).selectExpr(
        "id AS seq",
        "'A' AS instrument",
        "timestamp_seconds(id DIV 2) AS ts",
        "sin(id) AS sell",
    )
    assert Slicing(quotes_df, SERIES_KEY, TIME_ORDER, reach=49).n_slices > 10
    rolling_window = Window.orderBy("seq").rowsBetween(-49, 0)
    expected_stddev = F.when(
        F.col("seq") >= 49, F.stddev_samp("sell").over(rolling_window)
    )
    sliced_df = rolling_volatility(quotes_df, size=50).select("seq", "rolling_stddev")
    assert_same_rows(sliced_df, quotes_df.withColumn("rolling_stddev", expected_stddev))


def test_daily_median_matches_builtin_for_large_and_small_groups(rows):
    prices_df = drop_null_prices(rows.dropna(subset="instrument"))
    assert Slicing(prices_df, DAY_KEY, TIME_ORDER).has_cuts
    expected_df = prices_df.groupBy(*DAY_KEY).agg(
        F.median("sell").alias("median_price")
    )
    assert_same_rows(expected_df, series_metrics(prices_df))


@pytest.mark.parametrize("keys", [SERIES_KEY, []])
def test_running_aggregates_span_slice_boundaries(rows, keys):
    aggregates = {
        "total": RunningAggregate(F.sum, "sell"),
        "peak": RunningAggregate(F.max, "sell", PRECEDING_ROWS),
        "floor": RunningAggregate(F.min, "sell", WHOLE_SERIES),
        "size": RunningAggregate(F.sum, F.lit(1), WHOLE_SERIES),
    }
    window = Window.partitionBy(*keys).orderBy(*TIME_ORDER)
    expected_columns = {
        name: spec.aggregate(spec.value).over(
            window.rowsBetween(Window.unboundedPreceding, spec.extent)
        )
        for name, spec in aggregates.items()
    }
    sliced_df = series.with_running_aggregates(rows, keys, TIME_ORDER, **aggregates)
    assert_same_rows(sliced_df, rows.withColumns(expected_columns))


def test_runs_are_merged_across_slice_boundaries(rows):
    expected = []
    sorted_rows = tuples(rows, "instrument", "ts", "seq", "buy")
    for _, series_rows in groupby(sorted_rows, lambda row: row[0]):
        runs = [
            [row[2] for row in run]
            for _, run in groupby(series_rows, lambda row: row[3])
        ]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            expected.append((run[0], run[-1], next_run[0], len(run)))
    runs = series.collapse_runs(rows, SERIES_KEY, TIME_ORDER, ["buy"])
    run_bounds_df = runs.select(
        "first.seq", "last.seq", "following.seq", "n_rows"
    ).toDF(*"abcd")
    assert tuples(run_bounds_df) == sorted(expected)


def test_statistics_of_sliced_groups_are_exact(rows):
    counts_df = count_values(rows, SERIES_KEY, "sell")
    assert Slicing(counts_df, SERIES_KEY, ["sell"]).has_cuts
    expected_df = (
        rows.dropna(subset="sell")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("size"),
            F.median("sell").alias("median"),
            F.avg("sell").alias("mean"),
            F.min("sell").alias("low"),
            F.max("sell").alias("high"),
            F.coalesce(F.stddev_samp("sell"), F.lit(0.0)).alias("deviation"),
        )
    )
    assert_same_rows(describe_counts(counts_df, SERIES_KEY, "sell"), expected_df)


def test_hot_keys_and_timestamps_are_split_across_slices(rows):
    sliced_df = Slicing(rows, SERIES_KEY, TIME_ORDER).assign(rows)
    max_slice_size = (
        sliced_df.groupBy(*SERIES_KEY, "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < rows.count() / 20


def test_slice_count_is_capped_to_bound_sample_size(spark, monkeypatch):
    monkeypatch.setattr(series, "MAX_SLICES", 4)
    assert Slicing(spark.range(200_000), [], ["id"]).n_slices == 4
