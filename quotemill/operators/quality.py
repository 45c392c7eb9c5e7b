"""Data quality reports on the completeness, timeliness and validity of raw and stored quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import HOUR_SECONDS, quote_date, seconds_between
from quotemill.operators.cleaning import (
    filter_accepted,
    validate_quotes,
    filter_instruments,
    with_tracked,
)
from quotemill.operators.mart import daily_price_counts, drop_null_prices, union_tagged
from quotemill.operators.rows import (
    DAY_KEY,
    QUOTE_KEY,
    SERIES_KEY,
    TIME_ORDER,
    prepare_for_skew_join,
)
from quotemill.operators.series import (
    PRECEDING_ROWS,
    RunningAggregate,
    with_previous,
    with_running_aggregates,
)
from quotemill.operators.statistics import (
    describe_counts,
    exact_median,
    median_of_counts,
)
from quotemill.session import materialize


def raw_log_quality(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count untracked, rejected (by reason), duplicate and accepted rows per logging run."""
    fault_types = ["untracked", "bad_stamp", "bad_buy", "bad_sell"]
    fault = F.when(~F.col("tracked"), "untracked").otherwise(F.col("reject_reason"))
    is_valid = F.col("fault").isNull()
    counts = materialize(
        with_tracked(validate_quotes(raw), instruments)
        .withColumn("fault", fault)
        .groupBy(
            "logged_at", "fault", F.when(is_valid, F.struct(*QUOTE_KEY)).alias("quote")
        )
        .agg(F.count("*").alias("n"))
    )
    first_seen = (
        counts.where(is_valid)
        .groupBy("quote")
        .agg(F.min("logged_at").alias("logged_at"))
    )
    accepted_counts = first_seen.groupBy("logged_at").agg(
        F.count("*").alias("n_accepted")
    )
    conditions = {f"n_{name}": F.col("fault") == name for name in fault_types} | {
        "n_valid": is_valid
    }
    run_counts = counts.groupBy("logged_at").agg(
        F.sum("n").alias("n_rows"),
        *[
            F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ],
    )
    n_accepted = F.coalesce("n_accepted", F.lit(0))
    return run_counts.join(accepted_counts, "logged_at", "left").select(
        *run_counts.drop("n_valid").columns,
        (F.col("n_valid") - n_accepted).alias("n_repeated"),
        n_accepted.alias("n_accepted"),
    )


def reconcile_raw_log(
    raw: DataFrame, instruments: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count logged quotes that are matched, different or missing in `stored`, per instrument and day.

    The stored quotes are only used in semi-joins, so duplicates on either side cause no fan-out.
    """
    quote_cols = [*QUOTE_KEY, "buy", "sell"]
    valid = filter_accepted(validate_quotes(filter_instruments(raw, instruments)))
    logged = materialize(valid.select(*quote_cols).distinct())
    key_matches = stored.join(logged, QUOTE_KEY, "left_semi")
    stored_prices = materialize(key_matches.select(*quote_cols).distinct())
    matches = logged.join(stored_prices, quote_cols, "left_semi")
    tagged = union_tagged(
        {"logged": logged, "stored": stored_prices, "matched": matches}, "sign"
    )
    key_status = tagged.groupBy(*QUOTE_KEY).agg(
        *[
            F.bool_or(F.col("sign") == name).alias(name)
            for name in ("stored", "matched")
        ]
    )
    return key_status.groupBy("instrument", quote_date()).agg(
        F.count("*").alias("n_keys"),
        F.count_if("matched").alias("n_matched"),
        F.count_if(F.col("stored") & ~F.col("matched")).alias("n_different"),
        F.count_if(~F.col("stored")).alias("n_missing"),
    )


def _with_prior_max_ts(quotes: DataFrame) -> DataFrame:
    return with_running_aggregates(
        quotes,
        SERIES_KEY,
        ["seq"],
        newest_ts=RunningAggregate(F.max, "ts", PRECEDING_ROWS),
    )


def filter_late_day_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes that arrived after a quote for the same instrument from a later UTC day."""
    is_late = F.to_date("newest_ts") > F.to_date("ts")
    return _with_prior_max_ts(quotes).where(is_late).drop("newest_ts")


def late_arrivals(quotes: DataFrame) -> DataFrame:
    """Count out-of-order quotes per instrument and summarize their lateness in seconds."""
    lateness = seconds_between("ts", "newest_ts")
    counts = materialize(
        _with_prior_max_ts(quotes)
        .groupBy("instrument", F.when(lateness > 0, lateness).alias("lateness"))
        .agg(F.count("*").alias("n"))
    )
    thresholds = {"n_late": 0, "n_over_two_hours": 2 * HOUR_SECONDS}
    totals = counts.groupBy("instrument").agg(
        F.sum("n").alias("n_quotes"),
        F.max("lateness").alias("max_lateness"),
        *[
            F.sum(F.when(F.col("lateness") > seconds, F.col("n")).otherwise(0)).alias(
                name
            )
            for name, seconds in thresholds.items()
        ],
    )
    medians = median_of_counts(counts, SERIES_KEY, "lateness", "median_lateness")
    return totals.join(medians, SERIES_KEY, "left").select(
        "instrument", "n_quotes", *thresholds, "median_lateness", "max_lateness"
    )


def find_quote_gaps(
    quotes: DataFrame, min_seconds: int = HOUR_SECONDS, factor: float = 2.5
) -> DataFrame:
    """Find gaps longer than both `min_seconds` and `factor` times the instrument's median interval.

    Intervals up to `min_seconds` are pre-aggregated into counts, and the number of longer ones is
    at most the time span divided by `min_seconds`. This bounds the size of the median's window.
    """
    interval = F.col("gap_seconds")
    interval_counts = (
        with_previous(quotes, SERIES_KEY, TIME_ORDER, "ts")
        .withColumn("gap_seconds", seconds_between("prev_ts", "ts"))
        .where(interval > 0)
        .groupBy(
            "instrument",
            F.when(interval > min_seconds, F.col("prev_ts")).alias("gap_start"),
            F.when(interval > min_seconds, F.col("ts")).alias("gap_end"),
            interval,
        )
        .agg(F.count("*").alias("n"))
    )
    median_interval = F.percentile(interval, 0.5, F.col("n")).over(
        Window.partitionBy("instrument")
    )
    return (
        interval_counts.withColumn("usual_seconds", median_interval)
        .where((interval > min_seconds) & (interval > factor * F.col("usual_seconds")))
        .drop("n")
    )


def detect_price_spikes(
    quotes: DataFrame,
    min_sells: int = 5,
    mad_threshold: float = 6,
    one_part_in: float = 50,
) -> DataFrame:
    """Return quotes whose sell price is an outlier relative to the daily median.

    An outlier differs from the median by more than `mad_threshold` median absolute deviations (MAD)
    and by more than `abs(median) / one_part_in`. The daily price range rules out most days on the
    second condition, so their MAD is never computed.
    """
    median = F.col("day_median")
    min_distance = F.abs(median) / one_part_in
    candidate_days = materialize(
        describe_counts(daily_price_counts(quotes), DAY_KEY, "sell")
        .withColumnRenamed("median", "day_median")
        .where(F.col("size") >= min_sells)
        .where(F.greatest(F.col("high") - median, median - F.col("low")) > min_distance)
        .select(*DAY_KEY, "day_median")
    )
    candidates = materialize(
        drop_null_prices(quotes.select("seq", "instrument", "ts", "sell"))
        .join(candidate_days, DAY_KEY)
        .withColumn("distance", F.abs(F.col("sell") - median))
    )
    daily_mad = exact_median(candidates, DAY_KEY, "distance", "day_mad")
    return (
        candidates.where(F.col("distance") > min_distance)
        .join(prepare_for_skew_join(daily_mad), DAY_KEY)
        .where(F.col("distance") > mad_threshold * F.col("day_mad"))
        .select("seq", "instrument", "ts", "sell", "day_median", "day_mad")
    )
