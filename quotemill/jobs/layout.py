"""Cluster quotes for lookups by time or price, and measure row group pruning."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.functions.times import hour_number
from quotemill.jobs.progress import get_backlog
from quotemill.operators.curve import with_curve_index
from quotemill.session import materialize, register_pickle_by_value, spread
from quotemill.sinks.files import resolve_filesystem
from quotemill.sinks.table import Table
from quotemill.sinks.warehouse import Warehouse

# Approximate number of row groups per table, exceeded only when they would grow too large.
_TARGET_ROW_GROUPS = 1024
_FEWEST_ROWS, _MOST_ROWS = 32, 2**21
# Ratio of each price band's upper bound to its lower bound.
BAND_RATIO = 1.01
_ROW_GROUP_STATS_SCHEMA = pa.schema(
    {
        "min_ts": pa.timestamp("us", "UTC"),
        "max_ts": pa.timestamp("us", "UTC"),
        "min_sell": pa.float64(),
        "max_sell": pa.float64(),
    }
)


def write_curve_clustered(
    quotes: DataFrame, warehouse: Warehouse, group_rows: int = 0
) -> DataFrame:
    """Overwrite `curve_quotes` with quotes clustered by a Hilbert curve on time and sell price.

    This enables data skipping: a plain filter on `ts`, `sell` or both reads only the row groups
    whose Parquet statistics allow a match. Unless `group_rows` is given, the row group size scales
    with the table size.
    """
    table = _get_sized_table(quotes, warehouse, group_rows)
    table.replace(_with_curve_index(quotes))
    return table.read().drop("curve")


def update_curve_layout(warehouse: Warehouse, group_rows: int = 0) -> DataFrame:
    """Incrementally update `curve_quotes`, clustering only the newly loaded quotes.

    Each appended batch is clustered on its own ranks, so later timestamps and price drift do not
    skew rows toward the edge of the curve, and no existing files are read. The first call clusters
    all quotes, as does a call with a backlog after a repair of the quotes table or after
    `write_curve_clustered`. Use that function to compact many small updates.
    """
    quotes, clustered_table = map(warehouse.ensure_table, ("quotes", "curve_quotes"))
    if backlog := get_backlog(warehouse, "quotes", clustered_table):
        # An unlabeled commit does not record which source commits it covers.
        if backlog.appended is None or not clustered_table.commits()[-1].label:
            active_commits = quotes.current(
                quotes.commits()[: backlog.commits[-1].number]
            )
            df = quotes.read_commits(active_commits)
            write = Table.replace
        else:
            df, write = backlog.appended, Table.append
        write(
            _get_sized_table(df, warehouse, group_rows),
            _with_curve_index(df),
            backlog.label,
        )
    return clustered_table.read().drop("curve")


def _get_sized_table(quotes: DataFrame, warehouse: Warehouse, group_rows: int) -> Table:
    if not group_rows:
        group_rows = min(
            max(quotes.count() // _TARGET_ROW_GROUPS, _FEWEST_ROWS), _MOST_ROWS
        )
    table = warehouse.ensure_table("curve_quotes")
    table.spec = replace(table.spec, group_rows=group_rows)
    return table


def _with_curve_index(quotes: DataFrame) -> DataFrame:
    return with_curve_index(spread(quotes), F.unix_seconds("ts"), F.col("sell"))


def compute_lookup_costs(quotes: DataFrame) -> DataFrame:
    """Count the row groups a lookup must read for each hour and price band that has quotes.

    `quotes` is any scan of Parquet quotes. `lookup` is "hour" or "price". `cell` is the number of
    hours since the Unix epoch or of bands from a price of 1, and is null for non-positive prices.
    """
    stats_df = materialize(read_row_group_stats(quotes))
    by_hour = _count_row_groups_by_cell(quotes, stats_df, "ts", hour_number).select(
        F.lit("hour"), "*"
    )
    by_price = _count_row_groups_by_cell(quotes, stats_df, "sell", _price_band).select(
        F.lit("price"), "*"
    )
    return by_hour.union(by_price).toDF(
        "lookup", "cell", "n_quotes", "n_groups_read", "n_groups"
    )


def _count_row_groups_by_cell(
    quotes: DataFrame,
    stats_df: DataFrame,
    column: str,
    to_cell: Callable[[str], Column],
) -> DataFrame:
    """Count the row groups overlapping each cell, using a running sum of range starts and ends.

    The number of cells is bounded by the calendar for hours and by the range of a double for bands.
    """

    def count_by_cell(df: DataFrame, value_column: str) -> DataFrame:
        non_null_df = df.where(F.isnotnull(value_column))
        return non_null_df.groupBy(to_cell(value_column).alias("cell")).agg(
            F.count("*").alias(value_column)
        )

    min_column = f"min_{column}"
    max_column = f"max_{column}"
    events = count_by_cell(quotes, column)
    for bound_column in (min_column, max_column):
        events = events.unionByName(
            count_by_cell(stats_df, bound_column), allowMissingColumns=True
        )
    n_overlapping = F.sum(F.sum(min_column) - F.sum(max_column)).over(
        Window.orderBy("cell")
    ) + F.sum(max_column)
    cells = events.fillna(0, [column, min_column, max_column]).groupBy("cell")
    return cells.agg(
        F.sum(column).alias("n"), n_overlapping, F.lit(stats_df.count())
    ).where("n > 0")


def read_row_group_stats(quotes: DataFrame) -> DataFrame:
    """Return the min and max `ts` and `sell` of each row group, reading only Parquet footers."""
    register_pickle_by_value()

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            filesystem, path = resolve_filesystem(unquote(uri))
            footer = pq.read_metadata(path, filesystem=filesystem)
            row_groups = map(footer.row_group, range(footer.num_row_groups))
            yield pa.RecordBatch.from_pylist(
                [_extract_min_max(row_group) for row_group in row_groups],
                _ROW_GROUP_STATS_SCHEMA,
            )

    spark = quotes.sparkSession
    files = spark.createDataFrame(
        pa.table({"uri": pa.array(quotes.inputFiles(), pa.string())})
    )
    repartitioned_df = files.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.mapInArrow(
        read_footers, from_arrow_schema(_ROW_GROUP_STATS_SCHEMA)
    )


def _extract_min_max(row_group: pq.RowGroupMetaData) -> dict[str, object]:
    bounds = {}
    for column in map(row_group.column, range(row_group.num_columns)):
        name = column.path_in_schema
        stats = column.statistics
        if (
            stats
            and stats.has_min_max
            and f"min_{name}" in _ROW_GROUP_STATS_SCHEMA.names
        ):
            bounds |= {f"min_{name}": stats.min, f"max_{name}": stats.max}
    return bounds


def _price_band(price: str) -> Column:
    return F.floor(F.log(BAND_RATIO, price))
