"""Compare each instrument's two latest quotes and notify its channels if the price changed.

Jobs enqueue messages in the outbox and then deliver the pending ones, so a rerun retries only
failed deliveries. Messages are keyed by quote, so a correction stored with the same timestamp
triggers a separate alert.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.messages import fill_template
from quotemill.functions.prices import price_changed
from quotemill.functions.times import (
    UNPADDED_DISPLAY_FORMAT,
    timestamp_literal,
    format_local_time,
    quote_date,
)
from quotemill.jobs.progress import get_backlog, iter_backlog_steps
from quotemill.operators.alerts import (
    QUOTE_NOTIFICATION_KEY,
    Wording,
    filter_in_order_quotes,
    fan_out,
    render_alert,
    subscribed_channels,
    with_deltas,
)
from quotemill.operators.history import latest_by_time, latest_legacy_pair, latest_pair
from quotemill.operators.rows import (
    SERIES_KEY,
    prepare_for_skew_join,
    bloom_prefilter,
    top_per_key,
)
from quotemill.session import materialize
from quotemill.sinks.delivery import Sender, deliver_alerts, queue_alerts
from quotemill.sinks.warehouse import Warehouse

_PRICES_TEMPLATE = "was: sell {prev_sell} buy {prev_buy}\nnow: sell {sell} buy {buy}"
SUBSCRIBER_TEMPLATE = "{instrument} changed {time}\n" + _PRICES_TEMPLATE
OPERATOR_TEMPLATE = "{instrument} changed\n" + _PRICES_TEMPLATE


def send_outbox(warehouse: Warehouse, sender: Sender, clock: datetime) -> DataFrame:
    """Send pending outbox alerts, once per quote and channel, and return the delivery results."""
    tables = map(
        warehouse.ensure_table, ("alert_outbox", "delivery_log", "owed_alerts")
    )
    return deliver_alerts(*tables, sender, clock)


def _enqueue_messages(
    messages: DataFrame, source: str, warehouse: Warehouse, clock: datetime
) -> DataFrame:
    """Enqueue and return messages, each referencing its quote by `source` table and `seq`."""
    messages = materialize(
        messages.withColumn("quote_ref", F.concat_ws(":", F.lit(source), "seq"))
    )
    queue_alerts(messages, warehouse.ensure_table("alert_outbox"), clock)
    return messages


def _enqueue_and_send(
    messages: DataFrame,
    source: str,
    warehouse: Warehouse,
    sender: Sender,
    clock: datetime,
) -> DataFrame:
    """Enqueue and send messages, then return them with their current `delivered` status."""
    messages = _enqueue_messages(messages, source, warehouse, clock)
    send_outbox(warehouse, sender, clock)
    pending = (
        warehouse.ensure_table("owed_alerts")
        .read()
        .select(*QUOTE_NOTIFICATION_KEY, "alert_id")
    )
    return messages.join(pending, QUOTE_NOTIFICATION_KEY, "left").withColumn(
        "delivered", F.isnull("alert_id")
    )


def get_latest_price_changes(
    quotes: DataFrame, wording: Wording = Wording()
) -> DataFrame:
    """Return the instruments whose latest quote differs in price from the previous quote."""
    changes = with_deltas(latest_pair(quotes).where("changed"))
    return changes.withColumn("local_time", format_local_time("ts", wording.zone))


def run_alerts(
    quotes: DataFrame,
    subscriptions: DataFrame,
    instruments: DataFrame,
    warehouse: Warehouse,
    sender: Sender,
    clock: datetime,
    wording: Wording = Wording(),
) -> DataFrame:
    """Send the latest price changes to subscribers with both a personal and a group channel."""
    alerts = render_alert(
        get_latest_price_changes(quotes, wording), instruments, wording
    )
    channels = subscribed_channels(subscriptions).where("both_configured")
    messages = channels.join(prepare_for_skew_join(alerts), SERIES_KEY)
    price_columns = ["buy", "sell", "prev_buy", "prev_sell", "buy_delta", "sell_delta"]
    return _enqueue_and_send(messages, "quotes", warehouse, sender, clock).select(
        "instrument",
        "channel",
        "ts",
        *price_columns,
        "local_time",
        "message",
        "delivered",
    )


def _filter_recent_days(quotes: DataFrame, n: int) -> DataFrame:
    """Prefilter the history to a small superset of each instrument's `n` latest quotes."""
    days = quotes.select(*SERIES_KEY, quote_date()).distinct()
    latest_days = top_per_key(days, SERIES_KEY, [F.desc("quote_date")], n)
    return bloom_prefilter(
        quotes,
        latest_days.withColumnRenamed("quote_date", "ts"),
        [*SERIES_KEY, quote_date()],
    )


def newest_quotes(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh and return the two latest stored quotes for each instrument."""
    quotes_table = warehouse.ensure_table("quotes")
    latest_table = warehouse.ensure_table("newest_quotes")
    if backlog := get_backlog(warehouse, "quotes", latest_table):
        if backlog.appended is None:
            candidates = _filter_recent_days(quotes_table.read(), 2)
        else:
            candidates = latest_table.read().union(backlog.appended)
        latest_table.replace(latest_by_time(candidates), backlog.label)
    return latest_table.read()


def update_alerts(
    subscriptions: DataFrame,
    instruments: DataFrame,
    warehouse: Warehouse,
    sender: Sender,
    clock: datetime,
    wording: Wording = Wording(),
) -> DataFrame:
    """Run alerts incrementally, reading only the warehouse quotes loaded since the last run."""
    quotes = newest_quotes(warehouse)
    return run_alerts(
        quotes, subscriptions, instruments, warehouse, sender, clock, wording
    )


def queue_new_changes(
    channels: DataFrame,
    instruments: DataFrame,
    warehouse: Warehouse,
    clock: datetime,
    wording: Wording = Wording(),
) -> None:
    """Record and enqueue an alert for each price change in the quotes loaded since the last call.

    `channels` must contain one row per (`instrument`, `channel`) pair to notify.

    Unlike the hourly check, this captures every change between runs. Late-arriving quotes do not
    trigger alerts. The first call only records a baseline. A rewrite of the quotes table likewise
    only resets the baseline, but loads before and after it still trigger alerts.
    """
    table_names = ("quotes", "announced_quotes", "price_alerts")
    quotes_table, state_table, alerts_table = map(warehouse.ensure_table, table_names)
    if not quotes_table.commits():
        # Commit an empty baseline so that changes in the first load trigger alerts.
        quotes_table.append(quotes_table.read())
    for step in iter_backlog_steps(warehouse, "quotes", state_table):
        if step.appended is None:
            candidates = _filter_recent_days(quotes_table.read_commits(step.commits), 1)
        else:
            candidates = state_table.read().union(step.appended)
            changes = filter_in_order_quotes(candidates).where(price_changed())
            changes = changes.withColumn(
                "local_time", format_local_time("ts", wording.zone)
            )
            alerts = materialize(render_alert(changes, instruments, wording))
            if not alerts.isEmpty():
                new_alerts = alerts.join(
                    alerts_table.read_same_hours(alerts), "seq", "left_anti"
                )
                alerts_table.append(new_alerts, step.label)
                _enqueue_messages(fan_out(alerts, channels), "quotes", warehouse, clock)
        state_table.replace(latest_by_time(candidates, 1), step.label)


def _format_display_time(clock: datetime) -> Column:
    return format_local_time(timestamp_literal(clock), "UTC", UNPADDED_DISPLAY_FORMAT)


def _format_legacy_message(template: str, clock: datetime) -> Column:
    field_names = ("instrument", "sell", "buy", "prev_sell", "prev_buy")
    fields = {name: F.col(name).cast("string") for name in field_names}
    return fill_template(template, fields | {"time": _format_display_time(clock)})


def _legacy_price_columns() -> list[Column | str]:
    current_prices = [F.col(side).alias(f"{side}_price") for side in ("sell", "buy")]
    return ["ts", *current_prices, "prev_sell", "prev_buy"]


def run_alerts_any_channel(
    legacy: DataFrame,
    subscriptions: DataFrame,
    warehouse: Warehouse,
    sender: Sender,
    clock: datetime,
    template: str = SUBSCRIBER_TEMPLATE,
) -> DataFrame:
    """Send changes between the two last-inserted legacy quotes to every configured channel."""
    changes = latest_legacy_pair(legacy).where("changed")
    alerts = changes.withColumn("message", _format_legacy_message(template, clock))
    channels = (
        subscriptions.where("configured").select("instrument", "channel").distinct()
    )
    messages = channels.join(prepare_for_skew_join(alerts), SERIES_KEY)
    display_time = _format_display_time(clock).alias("shown_time")
    return _enqueue_and_send(
        messages, "legacy_quotes", warehouse, sender, clock
    ).select(
        "instrument",
        "channel",
        *_legacy_price_columns(),
        display_time,
        "message",
        "delivered",
    )


def run_alerts_one_channel(
    legacy: DataFrame,
    instruments: DataFrame,
    warehouse: Warehouse,
    sender: Sender,
    clock: datetime,
    channel: str = "",
    template: str = OPERATOR_TEMPLATE,
) -> DataFrame:
    """Send changes on the scraped price boards to a single operator channel, if one is given.

    Each board's `outcome` is no_data, no_previous, unchanged, no_channel, sent or failed.
    """
    boards = instruments.where(F.col("kind") == "board").select(*SERIES_KEY)
    pairs = materialize(boards.join(latest_legacy_pair(legacy), SERIES_KEY, "left"))
    messages = pairs.where("changed").withColumns(
        {"channel": F.lit(channel), "message": _format_legacy_message(template, clock)}
    )
    if channel:
        deliveries = _enqueue_and_send(
            messages, "legacy_quotes", warehouse, sender, clock
        )
    else:
        deliveries = messages.withColumn("delivered", F.lit(False)).limit(0)
    outcome = (
        F.when(F.col("seq").isNull(), "no_data")
        .when(F.col("prev_seq").isNull(), "no_previous")
        .when(~F.col("changed"), "unchanged")
        .when(F.col("delivered").isNull(), "no_channel")
        .when(F.col("delivered"), "sent")
        .otherwise("failed")
    )
    return pairs.join(
        deliveries.select(*SERIES_KEY, "message", "delivered"), SERIES_KEY, "left"
    ).select(
        "instrument", *_legacy_price_columns(), outcome.alias("outcome"), "message"
    )
