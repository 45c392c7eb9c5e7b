"""Queries for price change detection, alert rendering and alert delivery."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import alerts as alert_jobs
from quotemill.jobs import recovery, retries
from quotemill.operators import alerts, thresholds
from quotemill.plans.rehearsal import create_scratch_warehouse
from quotemill.sinks.delivery import (
    recovered_mock_sender,
    mock_sender,
    strict_mock_sender,
)
from quotemill.sources.parquet import load

# Run time of the hourly alert check, and the operator's notification channel.
ALERT_CHECK_TIME = datetime(2024, 3, 3, 4, 5, tzinfo=UTC)
OPERATOR_CHANNEL = "desk@push.example"


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical price changes with their buy and sell deltas and directions."""
    return alerts.price_changes(load(spark, data_dir, "stored_quotes"))


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an alert message for each historical price change."""
    instruments = load(spark, data_dir, "instruments")
    messages = alerts.render_alert(price_changes(spark, data_dir), instruments)
    return messages.select("seq", "instrument", "message")


def fan_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each price change to the channels subscribed to its instrument."""
    quotes = load(spark, data_dir, "stored_quotes")
    return alerts.fan_out_alerts(quotes, load(spark, data_dir, "subscriptions"))


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price changes that an hourly check misses or alerts on more than once."""
    return alerts.missed_alerts(load(spark, data_dir, "stored_quotes"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that differ from the last alerted price by at least 0.5%."""
    return thresholds.threshold_alerts(load(spark, data_dir, "stored_quotes"))


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send hourly alerts to subscribers with both channel kinds and return delivery results."""
    return alert_jobs.run_alerts(
        load(spark, data_dir, "stored_quotes"),
        load(spark, data_dir, "subscriptions"),
        load(spark, data_dir, "instruments"),
        create_scratch_warehouse(spark),
        mock_sender,
        ALERT_CHECK_TIME,
    )


def run_alerts_any_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert all configured channels on the latest legacy quotes and return delivery results."""
    return alert_jobs.run_alerts_any_channel(
        load(spark, data_dir, "legacy_quotes"),
        load(spark, data_dir, "subscriptions"),
        create_scratch_warehouse(spark),
        mock_sender,
        ALERT_CHECK_TIME,
    )


def run_alerts_one_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the operator was alerted for each scraped price board, and if not, why."""
    return alert_jobs.run_alerts_one_channel(
        load(spark, data_dir, "legacy_quotes"),
        load(spark, data_dir, "instruments"),
        create_scratch_warehouse(spark),
        mock_sender,
        ALERT_CHECK_TIME,
        OPERATOR_CHANNEL,
    )


def deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the pending alerts in the outbox and return delivery results."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, alert_outbox="alert_outbox", delivery_log="delivery_log"
    )
    return alert_jobs.send_outbox(warehouse, mock_sender, ALERT_CHECK_TIME)


def retry_parked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries of pending alerts over five hourly runs, with an outage in the first two."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, alert_outbox="alert_outbox", delivery_log="delivery_log"
    )
    for hour, sender in enumerate([mock_sender] * 2 + [recovered_mock_sender] * 3):
        retries.retry_parked_alerts(
            warehouse, sender, ALERT_CHECK_TIME + timedelta(hours=hour)
        )
    return retries.retry_report(warehouse)


def dead_letter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry pending alerts once with a sender that rejects long messages; return their states."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, alert_outbox="alert_outbox", delivery_log="delivery_log"
    )
    retries.retry_parked_alerts(
        warehouse, strict_mock_sender, ALERT_CHECK_TIME, max_refusals=3
    )
    return recovery.get_alert_states(warehouse)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered alert counts and delivery latency per channel."""
    outbox = load(spark, data_dir, "alert_outbox")
    return alerts.delivery_report(outbox, load(spark, data_dir, "delivery_log"))


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify expected alerts as delivered, pending or missing per instrument and channel."""
    tables = ("stored_quotes", "subscriptions", "alert_outbox", "delivery_log")
    return alerts.reconcile_alerts(*(load(spark, data_dir, table) for table in tables))
