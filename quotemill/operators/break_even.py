"""Compute the time until a purchase can be sold back to the dealer without a loss."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import is_tradable_quote
from quotemill.functions.times import seconds_between
from quotemill.operators.crossings import (
    SLICE_KEY,
    find_crossings_in_later_slices,
    find_next_crossings,
    is_new_high,
    map_sorted_groups,
)
from quotemill.operators.rows import QUOTE_KEY, SERIES_KEY, last_per_key
from quotemill.operators.series import Slicing
from quotemill.schemas import QUOTES
from quotemill.session import materialize


def break_even_times(quotes: DataFrame) -> DataFrame:
    """For each quote, find the first later quote whose `buy` is at least this quote's `sell`.

    Uses only tradable quotes, deduplicated to the last arrival per instrument and timestamp.
    `even_ts`, `even_buy` and `wait_seconds` are null if no later quote breaks even.
    """
    tradable = quotes.where(is_tradable_quote()).select(
        "seq", *QUOTE_KEY, "buy", "sell"
    )
    slicing = Slicing(tradable, SERIES_KEY, ["ts"])
    deduplicated = slicing.assign(last_per_key(tradable, QUOTE_KEY, ["seq"]))
    results = map_sorted_groups(
        deduplicated.select(*tradable.columns, "_slice", "_long"),
        SLICE_KEY,
        ["ts"],
        _break_even_within_slices,
        f"{QUOTES}, _slice int, _long boolean, even_ts timestamp, even_buy double, is_high boolean",
    )
    columns = ["seq", *QUOTE_KEY, "sell", "even_ts", "even_buy"]
    if slicing.has_cuts:
        results = materialize(results)
        is_unresolved = F.col("_long") & F.col("even_ts").isNull()
        results = (
            results.where(~is_unresolved)
            .select(*columns)
            .unionByName(
                _break_even_across_slices(
                    results.where(is_unresolved), results.where("_long AND is_high")
                )
            )
        )
    return results.select(
        *columns, seconds_between("ts", "even_ts").alias("wait_seconds")
    )


def _breaks_even(
    sell: np.ndarray, low_buy: np.ndarray, high_buy: np.ndarray
) -> np.ndarray:
    return high_buy >= sell


def _break_even_within_slices(table: pa.Table, bounds: np.ndarray) -> pa.Table:
    buy = table["buy"].to_numpy()
    crossing_indices = find_next_crossings(
        buy, table["sell"].to_numpy(), bounds, _breaks_even
    )
    take_indices = pa.array(crossing_indices, mask=crossing_indices < 0)
    return (
        table.append_column("even_ts", table["ts"].take(take_indices))
        .append_column("even_buy", table["buy"].take(take_indices))
        .append_column("is_high", pa.array(is_new_high(buy, bounds)))
    )


def _break_even_across_slices(unresolved: DataFrame, highs: DataFrame) -> DataFrame:
    """Search later slices, where only a slice's new highs can be the first break-even quote."""
    queries = unresolved.select(*SLICE_KEY, "seq", F.col("sell").alias("level"))
    prices = highs.select(
        *SLICE_KEY, F.col("ts").alias("even_ts"), F.col("buy").alias("price")
    )
    crossings = find_crossings_in_later_slices(
        queries, prices, ["even_ts"], _breaks_even
    )
    crossings = crossings.select("seq", "even_ts", F.col("price").alias("even_buy"))
    return unresolved.select("seq", *QUOTE_KEY, "sell").join(crossings, "seq", "left")
