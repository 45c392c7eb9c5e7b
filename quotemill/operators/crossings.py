"""Find the first subsequent price that crosses a level, in series of any length.

A window frame cannot express this, because each row has its own threshold. Within a slice, NumPy
resolves all rows at once using a min/max segment tree. Queries left unresolved in their own slice
are routed directly to the first later slice whose low or high crosses their level.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import materialize, register_pickle_by_value

SLICE_KEY = ["instrument", "_slice"]
# To limit skew, a slice with more queries than this is replicated and its queries are salted.
QUESTIONS_PER_COPY = 1_000_000

# Takes (levels, block lows, block highs); returns whether each block has a price crossing its level.
CrossingPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PriceSegmentTree:
    """Min/max segment tree over a sequence of prices. NaN represents a missing price."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray | None = None):
        self._depth = max(len(lows) - 1, 1).bit_length()
        size = 1 << self._depth
        self._low, self._high = np.full((2, 2 * size), np.nan)
        self._low[size : size + len(lows)] = lows
        self._high[size : size + len(lows)] = lows if highs is None else highs
        for width in (1 << level for level in reversed(range(self._depth))):
            for tree, combine in ((self._low, np.fmin), (self._high, np.fmax)):
                children = tree[2 * width : 4 * width]
                tree[width : 2 * width] = combine(children[::2], children[1::2])

    def first_crossing(
        self,
        levels: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        crosses: CrossingPredicate,
    ) -> np.ndarray:
        """Return the first index in [start, stop) whose price crosses each level, or -1 if none."""
        size = 1 << self._depth
        match_idx = np.full(len(levels), -1)
        active_idx = np.flatnonzero(starts < stops)
        node = starts[active_idx] + size
        while len(active_idx):
            with np.errstate(over="ignore"):
                hit = crosses(levels[active_idx], self._low[node], self._high[node])
            done = hit & (node >= size)
            match_idx[active_idx[done]] = node[done] - size
            # Descend into a block that contains a crossing; otherwise skip to the largest one after it.
            next_node = node + 1
            node = np.where(
                hit & ~done, 2 * node, next_node // (next_node & -next_node)
            )
            block_start = (node << self._depth + 1 - np.frexp(node)[1]) - size
            is_active = ~done & (node > 1) & (block_start < stops[active_idx])
            active_idx = active_idx[is_active]
            node = node[is_active]
        return match_idx


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to Arrow tables of complete, sorted groups, passing the group boundary offsets.

    Each group must fit in a task's memory, as a slice does.
    """
    register_pickle_by_value()

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(chunks).combine_chunks()
            return func(table, _group_bounds(table, keys)).to_batches()

        buffer = []
        for batch in filter(len, batches):
            last_group_start = _group_bounds(pa.table(batch), keys)[-2]
            if last_group_start:
                yield from flush([*buffer, batch[:last_group_start]])
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from flush(buffer)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)
    return sorted_df.mapInArrow(scan_partition, schema)


def find_next_crossings(
    prices: np.ndarray,
    levels: np.ndarray,
    bounds: np.ndarray,
    crosses: CrossingPredicate,
) -> np.ndarray:
    """Return the index of the next row in each row's sorted group to cross its level, or -1."""
    stops = np.repeat(bounds[1:], np.diff(bounds))
    return PriceSegmentTree(prices).first_crossing(
        levels, np.arange(len(prices)) + 1, stops, crosses
    )


def find_crossings_in_later_slices(
    queries: DataFrame,
    prices: DataFrame,
    order_cols: Sequence[str],
    crosses: CrossingPredicate,
) -> DataFrame:
    """Match each query to the first row of `prices` in a later slice that crosses its `level`.

    Both inputs have the `SLICE_KEY` columns of long series and must share no other columns.
    `prices` needs a `price` column and is scanned twice. Unmatched queries are dropped, and
    `_found_slice` holds the slice of each match. Only each slice's low and high are collected to
    the driver, and the number of slices is bounded.
    """
    register_pickle_by_value()
    ranges = prices.groupBy(*SLICE_KEY).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    ranges = ranges.toArrow().sort_by([(name, "ascending") for name in SLICE_KEY])

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        instruments = ranges["instrument"].unique()
        slices = ranges["_slice"].to_numpy()
        tree = PriceSegmentTree(ranges["low"].to_numpy(), ranges["high"].to_numpy())

        def get_series_ids(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
            return (
                pc.index_in(rows["instrument"], instruments)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )

        packed_keys = get_series_ids(ranges) << 32 | slices
        for batch in batches:
            series_ids = get_series_ids(batch)
            starts = packed_keys.searchsorted(
                series_ids << 32 | batch["_slice"].to_numpy(), "right"
            )
            stops = packed_keys.searchsorted(series_ids + 1 << 32)
            match_idx = tree.first_crossing(
                batch["level"].to_numpy(), starts, stops, crosses
            )
            target_slices = pa.array(slices[match_idx[match_idx >= 0]], pa.int32())
            yield batch.filter(match_idx >= 0).append_column(
                "_found_slice", target_slices
            )

    routed = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, _found_slice int"
    )
    routed = materialize(routed)
    join_keys = ["instrument", "_found_slice"]
    salt_counts = routed.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / QUESTIONS_PER_COPY).alias("_copy")
    )
    candidates = prices.withColumnRenamed("_slice", "_found_slice")
    match_cols = [name for name in candidates.columns if name not in join_keys]
    query_cols = routed.columns

    def resolve_queries(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        price = table["price"].to_numpy()
        level = table["level"].to_numpy()
        match_idx = find_next_crossings(price, level, bounds, crosses)
        resolved = table.filter(match_idx >= 0)
        matches = table.take(match_idx[match_idx >= 0])
        return pa.table(
            {c: resolved[c] for c in query_cols} | {c: matches[c] for c in match_cols}
        )

    # Queries have nulls in the ordering columns, so they sort before all prices in their slice.
    query_salt = F.pmod(F.xxhash64(*query_cols), F.col("_copy"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_copy") - 1))
    salted_queries = routed.join(F.broadcast(salt_counts), join_keys).withColumn(
        "_copy", query_salt
    )
    candidates = candidates.join(F.broadcast(salt_counts), join_keys).withColumn(
        "_copy", all_salts
    )
    combined = salted_queries.unionByName(candidates, allowMissingColumns=True)
    schema = combined.select(*query_cols, *match_cols).schema.toDDL()
    return map_sorted_groups(
        combined, [*join_keys, "_copy"], order_cols, resolve_queries, schema
    )


def is_new_high(prices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the prices that exceed all earlier prices in their group."""
    rank = np.unique(prices, return_inverse=True)[1]
    rank += np.repeat(np.arange(len(bounds) - 1) * len(prices), np.diff(bounds))
    return np.diff(np.maximum.accumulate(rank), prepend=-1) > 0


def _group_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    run_ends = [
        pc.run_end_encode(table[key].combine_chunks()).run_ends.to_numpy()
        for key in keys
    ]
    return np.unique(np.concatenate([[0], *run_ends]))
