"""Streaming jobs that incrementally maintain exact daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.jobs.marts import affected_figures
from quotemill.jobs.progress import get_backlog
from quotemill.operators.incremental import filter_new_quotes
from quotemill.operators.mart import daily_price_counts, price_statistics
from quotemill.operators.rows import DAY_KEY, QUOTE_KEY, first_per_key
from quotemill.session import materialize
from quotemill.sinks.warehouse import Warehouse
from quotemill.streaming.batches import for_each_batch


def stream_daily_stats(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update `daily_stats`, storing counts per price instead of individual quotes."""
    counts_table = warehouse.ensure_table("price_counts")
    stats_table = warehouse.ensure_table("daily_stats")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        appended_df = counts_table.read_commits(
            [counts_table.append(daily_price_counts(batch_df), label)]
        )
        totals_df = (
            counts_table.read_same_days(appended_df)
            .join(appended_df.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi")
            .groupBy(*DAY_KEY, "sell")
            .agg(F.sum("n").alias("n"))
        )
        stats_table.upsert(materialize(price_statistics(totals_df)), label)

    return for_each_batch(quotes, warehouse, "daily_stats", write_batch)


def stream_mart_refresh(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each quote's first occurrence to `live_quotes` and refresh its day in `live_mart`.

    Affected days are derived from the stored commits, so they are not lost if the job restarts
    between the two writes.
    """
    quotes_table = warehouse.ensure_table("live_quotes")
    mart_table = warehouse.ensure_table("live_mart")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_df = filter_new_quotes(
            first_per_key(batch_df, QUOTE_KEY, ["seq"]),
            quotes_table.read_same_hours(batch_df),
        )
        quotes_table.append(new_df, label)
        if backlog := get_backlog(warehouse, "live_quotes", mart_table):
            mart_table.upsert(
                affected_figures(warehouse, "live_quotes", backlog), backlog.label
            )

    return for_each_batch(quotes, warehouse, "mart_refresh", write_batch)
