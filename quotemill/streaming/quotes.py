"""Streaming queries that ingest and deduplicate quotes and maintain the latest prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.prices import both_prices_known
from quotemill.functions.times import normalize_stamp, parse_stamp
from quotemill.operators.cleaning import (
    filter_accepted,
    validate_feed_records,
    rejected,
)
from quotemill.operators.incremental import filter_new_quotes
from quotemill.operators.rows import (
    QUOTE_KEY,
    SERIES_KEY,
    TIME_ORDER,
    first_per_key,
    with_columns_evaluated_once,
)
from quotemill.session import materialize
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.feeds import project_raw
from quotemill.streaming.batches import for_each_batch


def stream_ingest(
    polls: DataFrame, instruments: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Parse feed responses into `ingested_quotes`, quarantining invalid records.

    The output is not deduplicated and has no `seq`. `stream_feed_to_alerts` assigns sequence
    numbers and stores the quotes.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = materialize(batch_df)
        warehouse.ensure_table("rejected_records").append(
            rejected(batch_df), batch_label
        )
        warehouse.ensure_table("ingested_quotes").append(
            filter_accepted(batch_df), batch_label
        )

    validated_df = validate_feed_records(
        project_raw(polls, keep_broken=True), instruments
    )
    return for_each_batch(validated_df, warehouse, "ingest", write_batch)


def stream_dedup(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first raw row per instrument and timestamp to `first_seen`, even if it is late."""
    first_seen_table = warehouse.ensure_table("first_seen")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        deduped_df = materialize(
            first_per_key(batch_df, QUOTE_KEY, ["logged_at", "buy", "sell"])
        )
        first_seen_table.append(
            filter_new_quotes(deduped_df, first_seen_table.read_same_hours(deduped_df)),
            batch_label,
        )

    parsed_df = with_columns_evaluated_once(
        raw, ts=parse_stamp(normalize_stamp(F.col("stamp")))
    ).drop("stamp")
    return for_each_batch(
        parsed_df.dropna(subset=QUOTE_KEY), warehouse, "dedup", write_batch
    )


def stream_latest_prices(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each instrument's latest two-sided quote into `price_board`.

    The aggregation can use Spark's state store because it holds one row per instrument and is
    partially aggregated before the shuffle.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.ensure_table("price_board").upsert(materialize(batch_df), batch_label)

    latest_prices_df = (
        quotes.where(both_prices_known())
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.struct(*TIME_ORDER, "buy", "sell")).alias("newest"),
            F.min("ts").alias("first_ts"),
            F.count("*").alias("n_quotes"),
        )
        .select(*SERIES_KEY, "newest.*", "first_ts", "n_quotes")
    )
    return for_each_batch(
        latest_prices_df, warehouse, "latest_prices", write_batch
    ).outputMode("update")
