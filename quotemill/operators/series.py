"""Skew-resistant window functions for series of any length.

`Window.partitionBy("instrument")` sends all rows of an instrument to one task, and the market's
reference price alone can be a third of all quotes. The functions here return the same results as
that window, but first range-partition each long series into slices of similar size:

* A sparse sample of the rows (`_marks`) identifies the long series and their slice boundaries. Its
  size is capped, so it can be collected and broadcast. The sample affects only the partitioning,
  never the result.
* `with_bounded_window` overlaps adjacent slices to support `lag`, `lead` and row frames.
* `with_running_aggregates` propagates per-slice totals to compute cumulative aggregates.

Both shuffle the rows once and leave short series unsplit. The input is scanned more than once, so
materialize it first if it is expensive to compute or nondeterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.session import materialize

ROWS_PER_MARK = 512
SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 8
# Minimum samples per slice for each row of lookback or lookahead, which bounds the overlap.
SAMPLES_PER_OVERLAP = 4
# Caps both broadcasts: MAX_SLICES * SAMPLES_PER_SLICE samples, and 2 * MAX_SLICES slice totals.
MAX_SLICES = 2**15

_SEARCH_COLUMNS = ("_marks", "_place")


class Slicing:
    """Slice boundaries for the series in `df`, identified by `keys` and sorted by `order_by`.

    The constructor eagerly scans those columns to sample them. The sampling rate increases with
    `reach`, the maximum number of rows that a window frame looks back or ahead.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        reach: int = 0,
    ):
        self._density = max(1, ceil(SAMPLES_PER_OVERLAP * reach / SAMPLES_PER_SLICE))
        self._per_slice = SAMPLES_PER_SLICE * self._density
        self._place = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
        # Without keys, all rows form one series. Its key is a computed 0 because Spark would
        # constant-fold a literal and turn the hash joins below into nested loop joins.
        key_exprs = keys or [f"hash({order_by[0]}) % 1"]
        self._keys = {f"_key{i}": key for i, key in enumerate(key_exprs)}
        samples = self._sample(df, [*keys, *order_by]).toArrow()
        self.n_slices = ceil(
            max(map(len, samples["_marks"]), default=1) / self._per_slice
        )
        self._marks = (
            df.sparkSession.createDataFrame(samples) if self.has_cuts else None
        )
        partition_cols = [*keys, "_slice"] if self.has_cuts else map(F.expr, key_exprs)
        self.window = Window.partitionBy(*partition_cols).orderBy(*order_by)

    @property
    def has_cuts(self) -> bool:
        """Whether any series is split. `n_slices` is the slice count of the longest series."""
        return self.n_slices > 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, zero-based within each series, and `_long`, true if the series is split."""
        if not self.has_cuts:
            return df.withColumns({"_slice": F.lit(0), "_long": F.lit(False)})
        return (
            self._search(df)
            .withColumn("_long", F.isnotnull("_marks"))
            .drop(*_SEARCH_COLUMNS)
        )

    def assign_overlapping(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Add `_slice`, replicating rows near a boundary into the adjacent slice.

        `_owner` holds each row's original slice. Samples are actual rows, so a range that extends
        n samples from a boundary contains at least n rows.
        """
        if max(before, after) > self._per_slice:
            raise ValueError("make the slicing with the `reach` of this frame")
        if not self.has_cuts:
            return df.withColumns({"_slice": F.lit(0), "_owner": F.lit(0)})
        start = f"_slice * {self._per_slice}"
        end = f"{start} + {self._per_slice}"
        near_start = (
            f"_slice > 0 AND coalesce(_place < get(_marks, {start} + {after}), true)"
        )
        near_end = f"size(_marks) > {end} AND _place >= get(_marks, {end} - {before})"
        target_slices = (
            f"sequence(_slice - if({near_start}, 1, 0), _slice + if({near_end}, 1, 0))"
        )
        return (
            self._search(df)
            .withColumn("_owner", F.col("_slice"))
            .withColumn(
                "_slice",
                F.expr(f"explode(if(_marks IS NULL, array(0), {target_slices}))"),
            )
            .drop(*_SEARCH_COLUMNS)
        )

    def slice_id(self) -> list[Column]:
        """Return the join key columns for a per-slice table passed to `attach`."""
        return [*self._aliased_keys(), F.col("_slice").alias("_for_slice")]

    def across_slices(self) -> WindowSpec:
        """Return a window over a per-slice table, partitioned by series and ordered by slice."""
        return Window.partitionBy(*self._keys).orderBy("_for_slice")

    def attach(self, sliced: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Broadcast and left-join a table that has at most one row per slice of a long series."""
        return self._look_up(sliced, per_slice, "_slice = _for_slice").drop(
            "_for_slice"
        )

    def _aliased_keys(self) -> list[Column]:
        return [F.expr(f"{key} AS {alias}") for alias, key in self._keys.items()]

    def _sample(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Sample sorted `_marks` for each long series. A fixed bucket count caps the sample size."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_slices = min(
            SLICES_PER_PARTITION * n_partitions, ceil(MAX_SLICES / self._density)
        )
        n_buckets = n_slices * self._per_slice
        rows_per_sample = ceil(ROWS_PER_MARK / self._density)
        row_hash = f"xxhash64({', '.join(columns)})"
        sample = F.struct(
            F.expr(row_hash), *self._aliased_keys(), self._place.alias("place")
        )
        return (
            df.where(f"{row_hash} % {rows_per_sample} = 0")
            .groupBy(F.expr(f"pmod({row_hash} DIV {rows_per_sample}, {n_buckets})"))
            .agg(F.min(sample).alias("mark"))
            .groupBy(*[f"mark.{alias}" for alias in self._keys])
            .agg(F.expr("sort_array(collect_list(mark.place)) AS _marks"))
            .where(f"size(_marks) > {SAMPLES_PER_SLICE}")
        )

    def _look_up(
        self, df: DataFrame, lookup_df: DataFrame, *conditions: str
    ) -> DataFrame:
        key_conditions = [f"{key} <=> {alias}" for alias, key in self._keys.items()]
        condition = F.expr(" AND ".join([*key_conditions, *conditions]))
        return df.join(F.broadcast(lookup_df), condition, "left").drop(*self._keys)

    def _search(self, df: DataFrame) -> DataFrame:
        """Binary search for the last boundary at or before each row, one `_slice` bit at a time."""
        df = self._look_up(df, self._marks)
        df = df.withColumns({"_place": self._place, "_slice": F.lit(0)})
        for bit in reversed(range((self.n_slices - 1).bit_length())):
            boundary = f"get(_marks, (_slice + {1 << bit}) * {self._per_slice})"
            df = df.withColumn(
                "_slice", F.expr(f"_slice + if({boundary} <= _place, {1 << bit}, 0)")
            )
        return df


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add window `columns` that look at most `before` rows back and `after` rows ahead."""
    slicing = slicing or Slicing(df, keys, order_by, reach=max(before, after))
    return (
        slicing.assign_overlapping(df, before, after)
        .withColumns(columns(slicing.window))
        .where("_slice = _owner")
        .drop("_slice", "_owner")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *names: str
) -> DataFrame:
    """Add `prev_<name>` from the previous row, null at the start of a series."""
    return with_bounded_window(
        df,
        keys,
        order_by,
        lambda window: {f"prev_{name}": F.lag(name).over(window) for name in names},
        before=1,
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *names: str
) -> DataFrame:
    """Add `next_<name>` from the next row, null at the end of a series."""
    return with_bounded_window(
        df,
        keys,
        order_by,
        lambda window: {f"next_{name}": F.lead(name).over(window) for name in names},
        after=1,
    )


PRECEDING_ROWS = -1
THROUGH_CURRENT_ROW = Window.currentRow
WHOLE_SERIES = Window.unboundedFollowing

_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """`F.sum`, `F.max` or `F.min` of a value, over a frame from the series start to `extent`."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    extent: int = THROUGH_CURRENT_ROW


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, named after its keyword argument."""
    slicing = Slicing(df, keys, order_by)
    start = Window.unboundedPreceding
    local_aggs = {
        name: spec.aggregate(spec.value).over(
            slicing.window.rowsBetween(start, spec.extent)
        )
        for name, spec in aggregates.items()
    }
    if not slicing.has_cuts:
        return df.withColumns(local_aggs)
    totals, carry_cols, combined = [], {}, {}
    for name, spec in aggregates.items():
        carry_name = f"_carry_{name}"
        is_unbounded = spec.extent == WHOLE_SERIES
        carry_window = slicing.across_slices().rowsBetween(
            start, WHOLE_SERIES if is_unbounded else PRECEDING_ROWS
        )
        combine = F.coalesce if is_unbounded else _COMBINERS[spec.aggregate]
        totals.append(spec.aggregate(spec.value).alias(carry_name))
        carry_cols[carry_name] = spec.aggregate(carry_name).over(carry_window)
        combined[name] = combine(F.col(carry_name), F.col(name))
    sliced = slicing.assign(df)
    carry_df = (
        sliced.where("_long")
        .groupBy(*slicing.slice_id())
        .agg(*totals)
        .withColumns(carry_cols)
    )
    return (
        slicing.attach(sliced, carry_df)
        .withColumns(local_aggs)
        .withColumns(combined)
        .drop("_slice", "_long", *carry_cols)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each series, or globally if `keys` is empty."""
    return with_running_aggregates(
        df, keys, order_by, **{name: RunningAggregate(F.sum, F.lit(1))}
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each run of consecutive rows with equal `value_cols` in a series into one row.

    The output has the key and value columns, `n_rows`, and three structs of the `order_by` columns:
    `first`, `last` and `following` (the row after the run, null at the end of the series).
    """
    slicing = Slicing(df, keys, order_by)
    window = slicing.window
    sort_key = F.struct(*order_by)
    value = F.struct(*value_cols)
    row_no = F.sum(F.lit(1)).over(window.rowsBetween(Window.unboundedPreceding, 0))
    run_boundaries = (
        slicing.assign(df)
        .withColumns(
            {
                "_row_no": row_no,
                "_opens": ~F.lag(value).over(window).eqNullSafe(value),
                "_closes": ~F.lead(value).over(window).eqNullSafe(value),
                "_following": F.lead(sort_key).over(window),
            }
        )
        .where("_opens OR _closes")
    )
    current_row = F.struct(sort_key.alias("place"), "_row_no", "_following")
    run_end = F.when(F.col("_closes"), current_row).otherwise(
        F.lead(current_row).over(window)
    )
    slice_runs = (
        run_boundaries.withColumn("_end", run_end)
        .where("_opens")
        .select(
            *keys,
            *value_cols,
            sort_key.alias("first"),
            F.col("_end.place").alias("last"),
            F.col("_end._following").alias("following"),
            F.expr("_end._row_no - _row_no + 1").alias("n_rows"),
            F.expr("_long AND (_row_no = 1 OR _end._following IS NULL)").alias(
                "_at_cut"
            ),
        )
    )
    if not slicing.has_cuts:
        return slice_runs.drop("_at_cut")
    slice_runs = materialize(slice_runs)
    merged_runs = _merge_runs_across_slices(
        slice_runs.where("_at_cut"), keys, value_cols
    )
    return slice_runs.where("NOT _at_cut").drop("_at_cut").unionByName(merged_runs)


def _merge_runs_across_slices(
    runs: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge runs that were split at slice boundaries. Each slice has at most two partial runs."""
    window = Window.partitionBy(*keys).orderBy("first")
    value = F.struct(*value_cols)
    slice_end_value = F.when(F.col("following").isNull(), value)
    return (
        runs.withColumns(
            {
                "_opens": ~F.lag(slice_end_value).over(window).eqNullSafe(value),
                "following": F.coalesce("following", F.lead("first").over(window)),
            }
        )
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, *value_cols, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("_run")
    )
