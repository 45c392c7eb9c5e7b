"""Streaming jobs that generate price alerts and monitor their delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.prices import price_changed
from quotemill.functions.times import DAY_SECONDS, MARKET_ZONE, format_local_time
from quotemill.operators.alerts import (
    DELIVERED_STATUS,
    filter_in_order_quotes,
    match_delivery_confirmations,
    with_deltas,
)
from quotemill.operators.rows import SERIES_KEY, last_per_key
from quotemill.session import materialize
from quotemill.sinks.warehouse import Warehouse
from quotemill.streaming.batches import for_each_batch

_MIN_SEQ = -(2**63)


def stream_price_alerts(
    quotes: DataFrame, warehouse: Warehouse, zone: str = MARKET_ZONE
) -> DataStreamWriter:
    """Append every price change to `price_alerts`, ignoring late and duplicate quotes.

    `last_quotes` holds each instrument's last accepted quote and never expires. It is written
    last, so a replayed batch either sees its original state or has nothing left to write.
    """
    alerts_table = warehouse.ensure_table("price_alerts")
    last_quotes_table = warehouse.ensure_table("last_quotes")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        combined_df = (
            last_quotes_table.read()
            .withColumn("seq", F.lit(_MIN_SEQ))
            .unionByName(batch_df)
        )
        changes_df = with_deltas(
            filter_in_order_quotes(combined_df).where(price_changed())
        )
        alerts_table.append(
            changes_df.withColumn("local_time", format_local_time("ts", zone)), label
        )
        ranked_df = combined_df.withColumn("earliness", F.bitwise_not("seq"))
        last_quotes_table.replace(
            last_per_key(ranked_df, SERIES_KEY, ["ts", "earliness"]), label
        )

    return for_each_batch(quotes, warehouse, "price_alerts", write_batch)


def stream_delivery_watch(
    outbox: DataFrame,
    attempts: DataFrame,
    warehouse: Warehouse,
    within_seconds: int = 600,
) -> DataStreamWriter:
    """Track in `delivery_watch` whether each alert was confirmed `within_seconds` of being queued.

    Either stream may lag the other by any amount. An alert counts as overdue until it is matched.
    """
    if not 0 <= within_seconds <= DAY_SECONDS:
        raise ValueError("an alert can be given at most a day to be confirmed")
    watch_table = warehouse.ensure_table("delivery_watch")
    deliveries_table = warehouse.ensure_table("deliveries")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        deliveries_table.append(
            batch_df.where(F.col("attempted_at").isNotNull()).distinct(), label
        )
        event_seconds = F.unix_seconds(F.coalesce("queued_at", "attempted_at"))
        lookup_times = [
            F.timestamp_seconds(event_seconds + sign * within_seconds)
            for sign in (-1, 0, 1)
        ]
        lookup_times_df = batch_df.select(F.explode(F.array(*lookup_times)))
        alert_columns = ["alert_id", "channel", "queued_at"]
        alert_ids_df = batch_df.select("alert_id").distinct()
        existing_df = watch_table.read_same_days(
            lookup_times_df.toDF("queued_at")
        ).join(alert_ids_df, "alert_id")
        alerts_df = (
            existing_df.select(*alert_columns)
            .union(batch_df.select(*alert_columns).dropna())
            .distinct()
        )
        deliveries_df = deliveries_table.read_same_days(
            lookup_times_df.toDF("attempted_at")
        )
        prior_confirmations_df = existing_df.select(
            "alert_id", "confirmed_at", F.lit(DELIVERED_STATUS)
        )
        outcomes_df = match_delivery_confirmations(
            alerts_df, deliveries_df.union(prior_confirmations_df), within_seconds
        )
        watch_table.upsert(materialize(outcomes_df), label)

    successful_attempts_df = attempts.where(F.col("status") == DELIVERED_STATUS)
    events_df = outbox.select("alert_id", "channel", "queued_at").unionByName(
        successful_attempts_df.select("alert_id", "attempted_at", "status"),
        allowMissingColumns=True,
    )
    return for_each_batch(events_df, warehouse, "delivery_watch", write_batch)
