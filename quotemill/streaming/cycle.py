"""End-to-end streaming pipeline from feed responses to alert delivery."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.times import quote_date
from quotemill.jobs.alerts import queue_new_changes
from quotemill.jobs.load import get_new_quotes
from quotemill.jobs.marts import update_mart
from quotemill.jobs.retries import retry_parked_alerts
from quotemill.operators.alerts import (
    Wording,
    summarize_notifications,
    subscribed_channels,
)
from quotemill.operators.cleaning import validate_feed_records, rejected
from quotemill.operators.rows import DAY_KEY, SERIES_KEY
from quotemill.session import materialize, scratch_scope
from quotemill.sinks.delivery import Sender
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.feeds import project_raw
from quotemill.streaming.batches import for_each_batch


def stream_feed_to_alerts(
    polls: DataFrame,
    instruments: DataFrame,
    subscriptions: DataFrame,
    warehouse: Warehouse,
    sender: Sender,
    wording: Wording = Wording(),
    fixed_clock: datetime | None = None,
    max_rest_batches: int = 64,
) -> DataStreamWriter:
    """Assign IDs to new quotes from feed responses, store them, update the mart and send alerts.

    Each stage reads the previous stage's stored output, so a replayed batch resumes without
    duplicate deliveries. Each message is attempted once in its batch. Failed messages are parked
    for retry, and their channel is probed with increasing backoff, capped at `max_rest_batches`.
    Subscriptions are snapshotted when the stream starts.
    """
    quotes_table = warehouse.ensure_table("quotes")
    rejects_table = warehouse.ensure_table("rejected_records")
    channels_df = materialize(
        subscribed_channels(subscriptions).where("both_configured")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_time = fixed_clock or datetime.now(UTC).replace(microsecond=0)
        # Catch up first, so the batch is compared with the current quotes from any writer.
        queue_new_changes(channels_df, instruments, warehouse, batch_time, wording)
        if label not in quotes_table.labels():
            validated_df = materialize(batch_df)
            rejects_table.append(rejected(validated_df), label)
            quotes_table.append(
                get_new_quotes(validated_df, ["poll_id"], quotes_table), label
            )
        # Alerts do not depend on the mart, so update it concurrently.
        refresh_mart = inheritable_thread_target(warehouse.spark)(
            scratch_scope()(update_mart)
        )
        with ThreadPoolExecutor(1) as pool:
            mart_future = pool.submit(refresh_mart, warehouse, batch_time)
            queue_new_changes(channels_df, instruments, warehouse, batch_time, wording)
            retry_parked_alerts(
                warehouse, sender, batch_time, max_rest_batches, try_all_new=True
            )
            mart_future.result()

    records_df = validate_feed_records(
        project_raw(polls, keep_broken=True), instruments
    )
    return for_each_batch(records_df, warehouse, "feed_to_alerts", write_batch)


def daily_activity(warehouse: Warehouse) -> DataFrame:
    """Return quote, alert and message counts and the average sell price per instrument and day.

    Only days with appended quotes are included.
    """
    ensure_table = warehouse.ensure_table
    quotes_table = ensure_table("quotes")
    appended_df = quotes_table.read_commits(
        [commit for commit in quotes_table.commits() if commit.mode == "append"]
    )
    messages_df = summarize_notifications(
        ensure_table("alert_outbox").read(), ensure_table("delivery_log").read()
    )
    aggregations = [
        (ensure_table("price_alerts").read(), F.count("*").alias("n_alerts")),
        (
            messages_df,
            F.count("*").alias("n_messages"),
            F.count_if("delivered").alias("n_delivered"),
        ),
    ]
    daily_df = appended_df.groupBy(*SERIES_KEY, quote_date()).agg(
        F.count("*").alias("n_added")
    )
    for df, *agg_exprs in aggregations:
        daily_df = daily_df.join(
            df.groupBy(*SERIES_KEY, quote_date()).agg(*agg_exprs), DAY_KEY, "left"
        )
    return daily_df.fillna(0).join(
        ensure_table("daily_mart").read().select(*DAY_KEY, "avg_sell"), DAY_KEY
    )
