"""Detect price changes, render alerts, fan them out to channels, and track their delivery."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.messages import fill_template, format_plain_decimal
from quotemill.functions.prices import direction_symbol, price_changed, price_delta
from quotemill.functions.times import (
    MARKET_ZONE,
    hour_number,
    format_local_time,
    seconds_between,
)
from quotemill.operators.rows import SERIES_KEY, TIME_ORDER, prepare_for_skew_join
from quotemill.operators.series import (
    PRECEDING_ROWS,
    RunningAggregate,
    with_bounded_window,
    with_previous,
    with_row_number,
    with_running_aggregates,
)
from quotemill.operators.statistics import median_of_counts
from quotemill.session import materialize

SIDES = ("buy", "sell")
DELIVERED_STATUS = 200
# Deduplication key: one notification per quote and channel, however often the alert was queued.
NOTIFICATION_KEY = ["instrument", "ts", "channel"]
# A correction shares the original quote's timestamp, so the jobs also key on `quote_ref`.
QUOTE_NOTIFICATION_KEY = [*NOTIFICATION_KEY, "quote_ref"]
# Each instrument's fan-out is split into tiles of about TILE_SIZE changes by TILE_SIZE channels.
TILE_SIZE = 128
_TILES_PER_PARTITION = 8


@dataclass(frozen=True)
class Wording:
    """The message template and formatting options for an alert.

    The template may use `label`, `time`, and for each of buy and sell: the price, `prev_<side>`,
    `<side>_delta` and `<side>_mark`.
    """

    template: str = (
        "{label} changed {time}\n"
        "was: sell {prev_sell} buy {prev_buy}\n"
        "sell {sell} {sell_mark} {sell_delta}\n"
        "buy {buy} {buy_mark} {buy_delta}"
    )
    up: str = "up"
    down: str = "down"
    zone: str = MARKET_ZONE


def with_deltas(quotes: DataFrame) -> DataFrame:
    """Add `<side>_delta` and `<side>_mark` to quotes that have previous price columns."""
    deltas = {f"{side}_delta": price_delta(side) for side in SIDES}
    directions = {f"{side}_mark": direction_symbol(price_delta(side)) for side in SIDES}
    return quotes.withColumns(deltas | directions)


def with_previous_prices(quotes: DataFrame) -> DataFrame:
    """Add `prev_buy` and `prev_sell` from the instrument's previous quote in time order."""
    return with_previous(quotes, SERIES_KEY, TIME_ORDER, *SIDES)


def price_changes(quotes: DataFrame) -> DataFrame:
    """Return quotes whose price differs from the previous quote, with deltas and directions."""
    return with_deltas(with_previous_prices(quotes).where(price_changed()))


def filter_in_order_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes that were their instrument's latest on arrival, and add the previous prices.

    Late and duplicate quotes are dropped and never used as a previous price.
    """
    sortable_quote = F.struct("ts", F.bitwise_not("seq"), "buy", "sell")
    latest_quote = RunningAggregate(F.max, sortable_quote, PRECEDING_ROWS)
    return (
        with_running_aggregates(quotes, SERIES_KEY, ["seq"], newest=latest_quote)
        .where(F.col("newest").isNull() | (F.col("ts") > F.col("newest.ts")))
        .withColumns({f"prev_{side}": F.col(f"newest.{side}") for side in SIDES})
        .drop("newest")
    )


def render_alert(
    changes: DataFrame, instruments: DataFrame, template: Wording = Wording()
) -> DataFrame:
    """Add the `message` for each change. A missing label falls back to the instrument code."""
    fields = {
        "label": F.coalesce(F.nullif(F.col("label"), F.lit("")), F.col("instrument")),
        "time": format_local_time("ts", template.zone),
    }
    for side in SIDES:
        fields |= {
            name: format_plain_decimal(name)
            for name in (side, f"prev_{side}", f"{side}_delta")
        }
        fields[f"{side}_mark"] = direction_symbol(
            price_delta(side), template.up, template.down
        )
    labelled = with_deltas(
        changes.join(instruments.select("instrument", "label"), SERIES_KEY, "left")
    )
    return labelled.withColumn(
        "message", fill_template(template.template, fields)
    ).drop("label")


def subscribed_channels(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct configured channels for each instrument.

    `both_configured` is true if any subscriber of the channel has both a personal and a group
    channel for that instrument.
    """
    subscriber_key = ["instrument", "subscriber_id"]
    configured = subscriptions.where("configured")
    kind = F.col("channel_kind")
    has_both = F.bool_or(kind == "personal") & F.bool_or(kind == "group")
    subscribers = configured.groupBy(*subscriber_key).agg(has_both.alias("has_both"))
    return (
        configured.join(prepare_for_skew_join(subscribers), subscriber_key)
        .groupBy("instrument", "channel")
        .agg(F.bool_or("has_both").alias("both_configured"))
    )


def fan_out(changes: DataFrame, channels: DataFrame) -> DataFrame:
    """Join each change (identified by `seq`) to every `channel` of its instrument.

    Adaptive query execution cannot anticipate the row explosion of this many-to-many join. Both
    sides are therefore salted, splitting each instrument's cross product into tiles based on their
    row counts, and the tiles are distributed across all partitions. Both inputs are read twice.
    """
    n_partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tiles = F.lit(_TILES_PER_PARTITION * n_partitions)
    n_buckets = F.ceil(F.count("*") / TILE_SIZE)
    grid_sizes = materialize(
        changes.groupBy(*SERIES_KEY)
        .agg(F.least(n_buckets, max_tiles).alias("_rows"))
        .join(
            channels.groupBy(*SERIES_KEY).agg(n_buckets.alias("_columns")), SERIES_KEY
        )
        .withColumn("_columns", F.least("_columns", F.ceil(max_tiles / F.col("_rows"))))
    )
    tile_key = [*SERIES_KEY, "_row", "_column"]

    def add_salt(df: DataFrame, key: str, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(grid_sizes, SERIES_KEY)
            .withColumn(salt_col, F.pmod(F.xxhash64(key), F.col(f"{salt_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(n_partitions, *tile_key)
        )

    salted_channels = add_salt(channels, "channel", "_column", "_row")
    return (
        add_salt(changes, "seq", "_row", "_column")
        .join(salted_channels, tile_key)
        .drop("_row", "_column")
    )


def fan_out_alerts(quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per price change in `quotes` and channel subscribed to its instrument."""
    changes = materialize(price_changes(quotes).select("seq", *SERIES_KEY, "ts"))
    alerts = fan_out(changes, materialize(subscribed_channels(subscriptions)))
    return alerts.select("seq", "channel", "instrument", "ts", "both_configured")


def missed_alerts(quotes: DataFrame) -> DataFrame:
    """Count changes per instrument that hourly polling of the last two quotes misses or repeats."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        prev_prices = {f"prev_{side}": F.lag(side).over(window) for side in SIDES}
        return prev_prices | {"next_ts": F.lead("ts").over(window)}

    # A quote is polled at every hour boundary until it is superseded; the last is polled once.
    n_polls = F.coalesce(hour_number("next_ts") - hour_number("ts"), F.lit(1))
    n_alerts = F.col("announced")
    return (
        with_bounded_window(
            quotes, SERIES_KEY, TIME_ORDER, build_lag_lead_columns, before=1, after=1
        )
        .select("instrument", F.when(price_changed(), n_polls).alias("announced"))
        .groupBy("instrument")
        .agg(
            F.count(n_alerts).alias("n_changes"),
            F.count_if(n_alerts == 0).alias("n_missed"),
            F.sum(F.greatest(n_alerts, F.lit(0))).alias("n_announcements"),
            F.sum(F.greatest(n_alerts - 1, F.lit(0))).alias("n_repeats"),
        )
    )


def summarize_notifications(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the lowest `alert_id`, its `message` and `delivered` per `QUOTE_NOTIFICATION_KEY`."""
    confirmed = (
        attempts.where(F.col("status") == DELIVERED_STATUS)
        .select("alert_id", "status")
        .distinct()
    )
    return (
        outbox.dropDuplicates(["alert_id"])
        .join(confirmed, "alert_id", "left")
        .groupBy(*QUOTE_NOTIFICATION_KEY)
        .agg(
            F.min("alert_id").alias("alert_id"),
            F.min_by("message", "alert_id").alias("message"),
            (F.count("status") > 0).alias("delivered"),
        )
    )


def reconcile_alerts(
    quotes: DataFrame, subscriptions: DataFrame, outbox: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count expected notifications by status, and unexpected ones, per instrument and channel.

    A notification is expected for each price change timestamp, on each channel of a subscriber with
    both channel kinds. To avoid building that cross product, change timestamps are ranked newest
    first and matched only to queued notifications; a channel's first missing rank gives its
    `last_unqueued_ts`.
    """
    channel_key = [*SERIES_KEY, "channel"]
    change_times = price_changes(quotes).select(
        *SERIES_KEY, "ts", (-F.unix_micros("ts")).alias("age")
    )
    change_times = materialize(
        with_row_number(
            materialize(change_times.distinct()), SERIES_KEY, ["age"], "rank"
        )
    )
    expected_counts = change_times.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_due"))
    eligible_channels = (
        subscribed_channels(subscriptions).where("both_configured").select(*channel_key)
    )

    queued = summarize_notifications(
        outbox.withColumn("quote_ref", F.lit("")), attempts
    )
    queued = queued.join(change_times, [*SERIES_KEY, "ts"], "left").select(
        *channel_key, "ts", "rank", "delivered"
    )
    is_matched = F.col("rank").isNotNull()
    running_matches = RunningAggregate(F.sum, is_matched.cast("int"))
    queued_counts = (
        with_running_aggregates(
            materialize(queued), channel_key, ["rank", "ts"], so_far=running_matches
        )
        .groupBy(*channel_key)
        .agg(
            F.count("*").alias("n_queued"),
            F.count_if(is_matched).alias("n_matched"),
            F.count_if(is_matched & F.col("delivered")).alias("n_delivered"),
            F.count_if(F.col("so_far") == F.col("rank")).alias("n_newest"),
        )
    )
    is_expected = F.col("n_due") > 0
    counts_if_expected = {
        n: F.when(is_expected, F.col(n)).otherwise(0)
        for n in ("n_matched", "n_delivered")
    }
    return (
        eligible_channels.join(prepare_for_skew_join(expected_counts), SERIES_KEY)
        .join(queued_counts, channel_key, "full")
        .fillna(0)
        .withColumns(counts_if_expected | {"rank": F.col("n_newest") + 1})
        .join(change_times, [*SERIES_KEY, "rank"], "left")
        .select(
            *channel_key,
            "n_due",
            "n_delivered",
            F.expr("n_matched - n_delivered AS n_pending"),
            F.expr("n_due - n_matched AS n_unqueued"),
            F.expr("n_queued - n_matched AS n_undue"),
            F.when(is_expected, F.col("ts")).alias("last_unqueued_ts"),
        )
    )


def delivery_report(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Report alerts, attempts, deliveries, duplicates and latency in seconds for each channel."""
    is_success = F.col("status") == DELIVERED_STATUS
    per_alert = attempts.groupBy("alert_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_success).alias("successes"),
        F.min(F.when(is_success, F.col("attempted_at"))).alias("delivered_at"),
    )
    delay_seconds = F.greatest(seconds_between("queued_at", "delivered_at"), F.lit(0))
    metrics = {
        "n_alerts": F.count("*"),
        "n_attempts": F.sum(F.coalesce("attempts", F.lit(0))),
        "n_untried": F.count_if(F.col("attempts").isNull()),
        "n_delivered": F.count_if(F.col("successes") > 0),
        "n_doubled": F.count_if(F.col("successes") > 1),
    }
    by_delay = materialize(
        outbox.dropDuplicates(["alert_id"])
        .join(per_alert, "alert_id", "left")
        .groupBy(
            "channel", F.when(F.col("successes") > 0, delay_seconds).alias("delay")
        )
        .agg(
            F.count("*").alias("n"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    return (
        by_delay.groupBy("channel")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.max("delay").alias("max_delay"),
        )
        .join(
            median_of_counts(by_delay, ["channel"], "delay", "median_delay"),
            "channel",
            "left",
        )
        .select("channel", *metrics, "median_delay", "max_delay")
    )


def match_delivery_confirmations(
    alerts: DataFrame, attempts: DataFrame, within_seconds: int
) -> DataFrame:
    """Find each alert's first delivery within `within_seconds` of `queued_at`.

    Expects distinct alerts. Those without such a delivery are flagged `overdue`.
    """
    successes = attempts.where(F.col("status") == DELIVERED_STATUS).select(
        "alert_id", "attempted_at"
    )
    is_on_time = F.abs(seconds_between("queued_at", "attempted_at")) <= within_seconds
    return (
        alerts.join(successes, "alert_id", "left")
        .groupBy("alert_id", "channel", "queued_at")
        .agg(F.min(F.when(is_on_time, F.col("attempted_at"))).alias("confirmed_at"))
        .withColumn("overdue", F.col("confirmed_at").isNull())
    )
