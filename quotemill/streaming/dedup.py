"""Deduplicate the raw log stream with bounded state, without dropping late rows.

A watermark lets Spark evict old keys, but also makes it drop rows that arrive behind the watermark.
The state store therefore only counts rows per key, and the rows themselves bypass it. In each
micro-batch, a key's count determines how it is handled:

* The count does not exceed this batch's rows: the key is new and is written without a lookup.
* The count is higher: the key was already emitted.
* There is no count: the key is behind the watermark and is looked up in the table's matching hours.

A row is *early* if its event time is well after its `logged_at`. In the state store it would either
advance the watermark prematurely or stay until the watermark caught up, which with severe clock
skew never happens. Early rows are therefore looked up too, and their hours are recorded because the
state is incomplete for them. The same applies to hours written by another job or an earlier
checkpoint.

An in-order stream thus never reads its target table, and the state holds only recent hours' keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.times import (
    HOUR_SECONDS,
    hour_number,
    normalize_stamp,
    parse_stamp,
    seconds_between,
)
from quotemill.operators.incremental import filter_new_quotes
from quotemill.operators.rows import QUOTE_KEY, with_columns_evaluated_once
from quotemill.session import materialize
from quotemill.sinks.table import Table
from quotemill.sinks.warehouse import Warehouse
from quotemill.streaming.batches import for_each_batch, writer_of

_DEDUP_ORDER = ["logged_at", "buy", "sell"]


def stream_dedup_bounded(
    raw: DataFrame, warehouse: Warehouse, memory_seconds: int = 6 * HOUR_SECONDS
) -> DataStreamWriter:
    """Append the first raw row per instrument and timestamp to `first_seen`, using bounded state.

    Keys are retained for `memory_seconds` behind the latest event time. This only affects how many
    rows need a table lookup; the result is the same for any setting and any event-time order.
    """
    first_seen_table, lookup_hours_table = map(
        warehouse.ensure_table, ("first_seen", "early_hours")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        candidates_df = materialize(_select_candidates(batch_df))
        n_keys, n_early = candidates_df.agg(
            F.count("*"), F.count_if("is_early")
        ).first()
        if not n_keys:
            return
        if n_early:
            early_hours_df = candidates_df.where("is_early").select("hour")
            lookup_hours_table.replace(
                lookup_hours_table.read().union(early_hours_df).distinct(), label
            )
        _record_external_write_hours(
            first_seen_table, lookup_hours_table, writer_of(label)
        )
        candidates_df = candidates_df.join(
            lookup_hours_table.read().withColumn("noted", F.lit(True)), "hour", "left"
        )
        is_confirmed_new = F.isnotnull("is_new") & F.isnull("noted")
        unconfirmed_df = candidates_df.where(~is_confirmed_new)
        new_df = filter_new_quotes(
            unconfirmed_df, first_seen_table.read_same_hours(unconfirmed_df)
        )
        first_seen_table.append(
            candidates_df.where(is_confirmed_new).unionByName(new_df), label
        )

    parsed_df = with_columns_evaluated_once(
        raw, ts=parse_stamp(normalize_stamp(F.col("stamp")))
    )
    quotes_df = parsed_df.select(*QUOTE_KEY, *_DEDUP_ORDER).dropna(subset=QUOTE_KEY)
    combined_df = quotes_df.unionByName(
        _count_recent_keys(quotes_df, memory_seconds), allowMissingColumns=True
    )
    return for_each_batch(
        combined_df, warehouse, "dedup_bounded", write_batch
    ).outputMode("update")


def _record_external_write_hours(
    first_seen_table: Table, lookup_hours_table: Table, writer_id: str
) -> None:
    """Record the hours that other writers added to `first_seen_table`, reading each commit once."""
    external_commits = [
        c
        for c in first_seen_table.current(first_seen_table.commits())
        if writer_of(c.label) != writer_id
    ]
    committed_labels = lookup_hours_table.labels()
    labels = [f"{writer_id}-after-{commit.token}" for commit in external_commits]
    n_processed = max(
        (n for n, label in enumerate(labels, 1) if label in committed_labels), default=0
    )
    if pending_commits := external_commits[n_processed:]:
        hours_df = first_seen_table.read_commits(pending_commits).select(
            hour_number("ts")
        )
        lookup_hours_table.replace(
            lookup_hours_table.read().union(hours_df).distinct(), labels[-1]
        )


def _is_early() -> Column:
    return ~(seconds_between("logged_at", "ts") <= HOUR_SECONDS).eqNullSafe(True)


def _count_recent_keys(quotes_df: DataFrame, memory_seconds: int) -> DataFrame:
    """Return the running count `n_so_far` per key ahead of the watermark, excluding early rows.

    Duplicates are partially aggregated before the shuffle.
    """
    watermarked_df = quotes_df.where(~_is_early()).withWatermark(
        "ts", f"{memory_seconds} seconds"
    )
    return watermarked_df.groupBy(*QUOTE_KEY).agg(F.count("*").alias("n_so_far"))


def _select_candidates(batch_df: DataFrame) -> DataFrame:
    """Return the first row per key, excluding known duplicates. `is_new` is true or null."""
    is_data_row = F.isnull("n_so_far")
    classified_df = batch_df.groupBy(*QUOTE_KEY).agg(
        F.min(F.when(is_data_row, F.struct(*_DEDUP_ORDER))).alias("first"),
        (F.max("n_so_far") == F.count_if(is_data_row & ~_is_early())).alias("is_new"),
        F.bool_or(is_data_row & _is_early()).alias("is_early"),
    )
    return classified_df.where("is_new IS NOT FALSE").select(
        *QUOTE_KEY, "first.*", "is_new", "is_early", hour_number("ts").alias("hour")
    )
