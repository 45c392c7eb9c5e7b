"""Alerts that fire when the price moves by a threshold from the last alerted price (the anchor).

Each alert sets the anchor for the next, so the alerts of a series form a chain: every quote points
to the first later quote that reaches its threshold. Chains are traversed by pointer doubling, and
every step distributes a long series across tasks:

1. For any initial anchor, a slice's first alert is at a new high or low of that slice, which then
   determines all its later alerts. Each slice precomputes the outcome for every such extreme.
2. Each possible final anchor of a slice is linked to the extreme that would trigger the next alert.
   Pointer doubling from the start of the series resolves the actual initial anchor of each slice.
3. Each slice traverses its chain from that anchor.

Short series need only the last step.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import pct_change
from quotemill.operators.crossings import (
    SLICE_KEY,
    CrossingPredicate,
    PriceSegmentTree,
    find_crossings_in_later_slices,
    find_next_crossings,
    is_new_high,
    map_sorted_groups,
)
from quotemill.operators.rows import SERIES_KEY, TIME_ORDER
from quotemill.operators.series import Slicing
from quotemill.session import materialize

# Prices are positive, so the first one always triggers against this sentinel, as alert number 0.
_NO_ANCHOR = 0.0
_BEFORE_ANY_SLICE = -1


def threshold_alerts(quotes: DataFrame, one_part_in: float = 200) -> DataFrame:
    """Return an alert for each positive sell price at least `anchor / one_part_in` from the anchor.

    An instrument's first sell price is its initial anchor. Each alert's price becomes the next one.
    """
    if one_part_in <= 0:
        raise ValueError("the threshold must be a positive part of the anchor price")
    is_far = partial(_reaches_threshold, one_part_in)
    priced = quotes.where(F.col("sell") > 0).select(*SERIES_KEY, *TIME_ORDER, "sell")
    slicing = Slicing(priced, SERIES_KEY, TIME_ORDER)
    sliced = slicing.assign(priced)
    default_state = {"anchor": _NO_ANCHOR, "next_no": 0}
    if slicing.has_cuts:
        initial_states = _initial_slice_states(
            sliced.where("_long"), slicing.n_slices, is_far
        )
        seeded = slicing.attach(
            sliced, initial_states.select(*slicing.slice_id(), *default_state)
        )
        seeded = seeded.where("NOT _long OR anchor IS NOT NULL").fillna(default_state)
    else:
        seeded = sliced.withColumns(
            {name: F.lit(value) for name, value in default_state.items()}
        )
    alerts = map_sorted_groups(
        seeded,
        SLICE_KEY,
        TIME_ORDER,
        partial(_slice_alerts, is_far),
        "seq long, instrument string, ts timestamp, sell double, anchor_sell double, alert_no long",
    )
    move_pct = pct_change(F.col("sell"), F.col("anchor_sell")).alias("move_pct")
    return alerts.select(
        "seq", "instrument", "ts", "sell", "anchor_sell", move_pct, "alert_no"
    )


def _reaches_threshold(
    one_part_in: float, anchor: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return one_part_in * np.maximum(anchor - low, high - anchor) >= anchor


def _initial_slice_states(
    sliced: DataFrame, n_slices: int, is_far: CrossingPredicate
) -> DataFrame:
    """Compute the initial `anchor` and `next_no` of each slice that contains an alert."""
    outcomes = materialize(
        map_sorted_groups(
            sliced,
            SLICE_KEY,
            TIME_ORDER,
            partial(_slice_outcomes, is_far),
            "instrument string, _slice int, row_no long, price double, exit double, n_alerts long",
        )
    )
    exits = outcomes.select(*SLICE_KEY, F.col("exit").alias("level"))
    origins = outcomes.select(*SERIES_KEY, F.lit(_BEFORE_ANY_SLICE), F.lit(_NO_ANCHOR))
    # A path links `level`, the final anchor of `_slice`, to `exit`, that of `_found_slice`.
    paths = find_crossings_in_later_slices(
        exits.union(origins).distinct(), outcomes, ["row_no"], is_far
    )
    paths = paths.withColumns(
        {"anchor": F.col("level"), "next_no": F.lit(0).cast("long")}
    )
    target_cols = ["_found_slice", "exit", "anchor"]
    paths = materialize(
        paths.select(*SLICE_KEY, "level", *target_cols, "next_no", "n_alerts")
    )
    from_origin = F.col("_slice") == _BEFORE_ANY_SLICE
    for _ in range((n_slices - 1).bit_length()):
        join_expr = "a.instrument = b.instrument AND a._found_slice = b._slice AND a.exit = b.level"
        doubled = paths.alias("a").join(paths.alias("b"), F.expr(join_expr))
        doubled = doubled.selectExpr(
            *[f"a.{name}" for name in (*SLICE_KEY, "level")],
            *[f"b.{name}" for name in target_cols],
            *[f"a.n_alerts + b.{name} AS {name}" for name in ("next_no", "n_alerts")],
        )
        paths = materialize(doubled.unionByName(paths.where(from_origin)))
    target_slice = F.col("_found_slice").alias("_slice")
    return paths.where(from_origin).select(
        *SERIES_KEY, target_slice, "anchor", "next_no"
    )


def _slice_outcomes(
    is_far: CrossingPredicate, table: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Compute a slice's final anchor and alert count for each new high or low as its first alert."""
    sell = table["sell"].to_numpy()
    next_idx = find_next_crossings(sell, sell, bounds, is_far)
    last_idx = np.where(next_idx < 0, np.arange(len(sell)), next_idx)
    n_steps = (next_idx >= 0).astype(np.int64)
    while (last_idx != last_idx[last_idx]).any():
        n_steps = n_steps + n_steps[last_idx]
        last_idx = last_idx[last_idx]
    extreme_idx = np.flatnonzero(is_new_high(sell, bounds) | is_new_high(-sell, bounds))
    outcomes = {
        "row_no": extreme_idx,
        "price": sell[extreme_idx],
        "exit": sell[last_idx[extreme_idx]],
        "n_alerts": n_steps[extreme_idx] + 1,
    }
    return pa.table(
        {name: table[name].take(extreme_idx) for name in SLICE_KEY} | outcomes
    )


def _slice_alerts(
    is_far: CrossingPredicate, table: pa.Table, bounds: np.ndarray
) -> pa.Table:
    sell = table["sell"].to_numpy()
    anchor = table["anchor"].to_numpy()
    starts = bounds[:-1]
    alert_idx = PriceSegmentTree(sell).first_crossing(
        anchor[starts], starts, bounds[1:], is_far
    )
    alert_idx = alert_idx[alert_idx >= 0]
    # Chains end at -1. Append a sentinel so that index -1 points to itself.
    jump = np.append(find_next_crossings(sell, sell, bounds, is_far), -1)
    while (next_idx := jump[alert_idx]).max(initial=-1) >= 0:
        alert_idx = np.concatenate([alert_idx, next_idx[next_idx >= 0]])
        jump = jump[jump]
    alert_idx.sort()

    slice_start = starts[starts.searchsorted(alert_idx, "right") - 1]
    alert_offset = np.arange(len(alert_idx)) - alert_idx.searchsorted(slice_start)
    alert_no = table["next_no"].to_numpy()[alert_idx] + alert_offset
    anchor_sell = np.where(
        alert_offset == 0, anchor[alert_idx], sell[np.roll(alert_idx, 1)]
    )
    return (
        table.select(["seq", "instrument", "ts", "sell"])
        .take(alert_idx)
        .append_column("anchor_sell", pa.array(anchor_sell))
        .append_column("alert_no", pa.array(alert_no))
        .filter(alert_no > 0)
    )
