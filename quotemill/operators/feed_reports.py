"""Feed monitoring reports built from logged poll responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import parse_price
from quotemill.functions.times import DAY_SECONDS, parse_local_time, seconds_between
from quotemill.operators.cleaning import filter_instruments
from quotemill.operators.rows import (
    prepare_for_skew_join,
    last_per_key,
    with_columns_evaluated_once,
)
from quotemill.operators.series import collapse_runs
from quotemill.operators.statistics import count_values, describe_counts
from quotemill.session import materialize
from quotemill.sources.feeds import (
    explode_feed_records,
    json_type,
    project_raw,
    with_records,
)
from quotemill.sources.transport import RetryRule, is_success_status, host


def feed_health(polls: DataFrame) -> DataFrame:
    """Count polls per feed and day by outcome: timeout, error, empty, broken or good."""
    outcome = (
        F.when(F.col("status").isNull(), "timeout")
        .when(~is_success_status(), "error")
        .when(F.col("records").isNull(), "broken")
        .when(F.size("records") == 0, "empty")
        .otherwise("good")
    )
    outcomes = ("timeout", "error", "empty", "broken", "good")
    is_good = F.col("outcome") == "good"
    return (
        with_records(polls)
        .withColumn("outcome", outcome)
        .groupBy("feed_id", F.to_date("captured_at").alias("poll_date"))
        .agg(
            F.count("*").alias("n_polls"),
            *[
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in outcomes
            ],
            F.sum(F.when(is_good, F.size("records")).otherwise(0)).alias("n_records"),
            F.max(F.when(is_good, F.col("captured_at"))).alias("last_good_at"),
        )
    )


def feed_outages(polls: DataFrame) -> DataFrame:
    """Return one row per run of a feed's consecutive timeouts and errors, with its recovery time."""
    outcomes = polls.withColumn(
        "failed", ~F.coalesce(is_success_status(), F.lit(False))
    )
    runs = collapse_runs(outcomes, ["feed_id"], ["captured_at", "poll_id"], ["failed"])
    return runs.where("failed").select(
        "feed_id",
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("first.captured_at").alias("started_at"),
        F.col("last.captured_at").alias("last_failed_at"),
        F.col("n_rows").alias("n_failed"),
        F.col("following.captured_at").alias("recovered_at"),
    )


def feed_schema_drift(polls: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types observed in feed records each day."""
    return (
        explode_feed_records(polls, "map<string, variant>")
        .select("feed_id", "captured_at", F.explode("record").alias("field", "value"))
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy(F.to_date("captured_at").alias("poll_date"), "field", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.min("captured_at").alias("first_seen_at"),
        )
    )


def feed_staleness(polls: DataFrame, stale_seconds: int = DAY_SECONDS) -> DataFrame:
    """Summarize price age per feed and instrument, based on the feed's reported update time."""
    instrument_code = F.col("record.GoldType")
    records = explode_feed_records(polls, "struct<GoldType variant, TimeUpdate string>")
    records_with_code = records.where(json_type(instrument_code) == "string")
    age = seconds_between(parse_local_time(F.col("record.TimeUpdate")), "captured_at")
    return (
        with_columns_evaluated_once(records_with_code, age=age)
        .groupBy("feed_id", instrument_code.cast("string").alias("instrument"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("age").isNull()).alias("n_unreadable"),
            F.count_if(F.col("age") > stale_seconds).alias("n_stale"),
            F.avg("age").alias("avg_age"),
            F.max("age").alias("max_age"),
        )
    )


def build_poll_sessions(polls: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate successful polls into one session per feed and `gap_seconds` tumbling window."""
    return (
        polls.where(is_success_status())
        .groupBy(
            "feed_id",
            F.floor(F.unix_seconds("captured_at") / gap_seconds).alias("interval"),
        )
        .agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            F.count("*").alias("n_polls"),
        )
        .drop("interval")
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a feed's sessions that are less than `gap_seconds` apart.

    The input is stored sessions plus the output of `build_poll_sessions`, so window partition size
    is bounded by the time range rather than the number of polls.
    """
    window = Window.partitionBy("feed_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", seconds_between(prev_max_end, "started_at") >= gap_seconds
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("feed_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_polls").alias("n_polls"),
        )
        .drop("session")
    )


def feed_disagreement(
    polls: DataFrame,
    instruments: DataFrame,
    min_feeds: int = 3,
    tolerance_pct: float = 0.5,
) -> DataFrame:
    """Report how often and how far sell prices deviate from the consensus, per feed and instrument.

    Only a feed's last positive price in each hour is used, so frequent polling adds no weight. The
    consensus is the median price in hours covered by at least `min_feeds` feeds. A price counts
    towards `n_off` if it deviates from the consensus by more than `tolerance_pct`.
    """
    hour_keys = ["instrument", "hour"]
    order_cols = ["captured_at", "poll_id", "item_no"]
    records = filter_instruments(project_raw(polls), instruments)
    sells = with_columns_evaluated_once(records, sell=parse_price(F.col("sell"))).where(
        F.col("sell") > 0
    )
    sells = sells.withColumn("hour", F.date_trunc("hour", "captured_at"))
    hourly_prices = last_per_key(
        sells.select("feed_id", *hour_keys, *order_cols, "sell"),
        ["feed_id", *hour_keys],
        order_cols,
    )
    hourly_prices = materialize(hourly_prices.drop(*order_cols))
    consensus = describe_counts(
        count_values(hourly_prices, hour_keys, "sell"), hour_keys, "sell"
    )
    consensus = consensus.where(F.col("size") >= min_feeds).select(*hour_keys, "median")

    deviation = F.abs(F.col("sell") - F.col("median"))
    exceeds_tolerance = 100 / tolerance_pct * deviation > F.col("median")
    return (
        hourly_prices.join(prepare_for_skew_join(consensus), hour_keys)
        .groupBy("feed_id", "instrument")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(exceeds_tolerance).alias("n_off"),
            F.max(F.try_divide(100 * deviation, "median")).alias("max_off_pct"),
            F.max(F.when(exceeds_tolerance, F.col("hour"))).alias("last_off_hour"),
        )
    )


def host_traffic(
    fetched_pages: DataFrame, retry_policy: RetryRule = RetryRule()
) -> DataFrame:
    """Summarize request volume, outcomes and the backoff implied by `retry_policy` for each host.

    `n_connections` is an upper bound on concurrent requests to the host.
    """
    outcomes = ("ok", "gave_up", "failed")
    backoff_seconds = retry_policy.first_wait_seconds * (
        F.pow(2, F.col("tries") - 1) - 1
    )
    return fetched_pages.groupBy(host()).agg(
        F.count("*").alias("n_pages"),
        F.sum("tries").alias("n_tries"),
        *[F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in outcomes],
        F.zeroifnull(F.sum(F.octet_length("html"))).alias("n_bytes"),
        F.sum(backoff_seconds).alias("backoff_seconds"),
        F.count_distinct("lane").alias("n_connections"),
    )
