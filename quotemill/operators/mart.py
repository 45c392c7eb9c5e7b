"""Sell price statistics by day and longer periods. All quotes, even duplicates, have equal weight."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.prices import pct_change, safe_pct_change
from quotemill.functions.times import explode_calendar_periods, quote_date
from quotemill.operators.rows import DAY_KEY, SERIES_KEY, TIME_ORDER, require_columns
from quotemill.operators.series import Slicing, with_bounded_window
from quotemill.operators.statistics import count_values, describe_counts, exact_median
from quotemill.session import materialize

PRICE_METRICS = ["median_price", "avg_sell", "min_price", "max_price", "volatility"]
MART_METRICS = [*PRICE_METRICS, "price_change"]
SERIES_METRICS = [
    "mean_price",
    "median_price",
    "price_change_avg",
    "price_volatility_avg",
]
ROLLING_WINDOW_SIZE = 5


def daily_window() -> WindowSpec:
    """Return a per-instrument window ordered by date. The number of days bounds partition size."""
    return Window.partitionBy("instrument").orderBy("quote_date")


def drop_null_prices(quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null sell price and add `quote_date`."""
    require_columns(quotes, "instrument", "ts", "sell")
    return quotes.where(F.col("sell").isNotNull()).withColumn(
        "quote_date", quote_date()
    )


def daily_price_counts(quotes: DataFrame) -> DataFrame:
    """Count the occurrences of each sell price per instrument and day, as `n`."""
    return count_values(drop_null_prices(quotes), DAY_KEY, "sell")


def price_statistics(
    counts: DataFrame, keys: Sequence[str] = tuple(DAY_KEY)
) -> DataFrame:
    """Compute `n_sells` and the `PRICE_METRICS` for each group from its sell price counts."""
    return describe_counts(counts, keys, "sell").withColumnsRenamed(
        {
            "size": "n_sells",
            "median": "median_price",
            "mean": "avg_sell",
            "low": "min_price",
            "high": "max_price",
            "deviation": "volatility",
        }
    )


def _avg_sell_pct_change(window: WindowSpec) -> Column:
    return safe_pct_change(F.col("avg_sell"), F.lag("avg_sell").over(window))


def day_over_day_change(daily_metrics: DataFrame) -> DataFrame:
    """Add `price_change`: the percent change in `avg_sell` since the previous day with data."""
    return daily_metrics.withColumn(
        "price_change", _avg_sell_pct_change(daily_window())
    )


def order_by_date(daily_metrics: DataFrame) -> DataFrame:
    """Sort daily rows by instrument and ascending date."""
    return daily_metrics.orderBy(*DAY_KEY)


def daily_mart(quotes: DataFrame) -> DataFrame:
    """Compute `n_sells` and the `MART_METRICS` per instrument and UTC day with a sell price."""
    return day_over_day_change(price_statistics(daily_price_counts(quotes)))


def daily_average(quotes: DataFrame) -> DataFrame:
    """Compute `avg_sell` per instrument and day. Days with only null prices get a null mean."""
    require_columns(quotes, "instrument", "ts", "sell")
    return quotes.groupBy("instrument", quote_date()).agg(
        F.avg("sell").alias("avg_sell")
    )


def daily_median(quotes: DataFrame) -> DataFrame:
    """Compute the exact `median_price` per instrument and day."""
    return exact_median(drop_null_prices(quotes), DAY_KEY, "sell", "median_price")


def daily_range(quotes: DataFrame) -> DataFrame:
    """Compute `min_price` and `max_price` per instrument and day."""
    by_day = drop_null_prices(quotes).groupBy(*DAY_KEY)
    return by_day.agg(
        F.min("sell").alias("min_price"), F.max("sell").alias("max_price")
    )


def daily_volatility(quotes: DataFrame) -> DataFrame:
    """Compute `volatility` (sample standard deviation) per instrument and day; 0 for one price."""
    volatility = F.coalesce(F.stddev_samp("sell"), F.lit(0.0)).alias("volatility")
    return drop_null_prices(quotes).groupBy(*DAY_KEY).agg(volatility)


def period_mart(
    quotes: DataFrame, periods: tuple[str, ...] = ("week", "month", "year")
) -> DataFrame:
    """Compute the mart metrics per `period` and `period_start` directly from individual quotes."""
    keys = ["instrument", "period", "period_start"]
    sells = drop_null_prices(quotes).select(
        "instrument", "sell", explode_calendar_periods("quote_date", periods)
    )
    window = Window.partitionBy("instrument", "period").orderBy("period_start")
    metrics = price_statistics(count_values(sells, keys, "sell"), keys)
    return metrics.withColumn("price_change", _avg_sell_pct_change(window))


def touched_days(new_quotes: DataFrame) -> DataFrame:
    """Return the distinct (instrument, day) keys whose metrics are affected by `new_quotes`."""
    return drop_null_prices(new_quotes).select(*DAY_KEY).distinct()


def day_spans(days: DataFrame, existing_spans: DataFrame | None = None) -> DataFrame:
    """Collapse consecutive days into [`first_day`, `last_day`] spans, merged with `existing_spans`."""
    spans = days.select(
        *SERIES_KEY, *[F.col("quote_date").alias(c) for c in ("first_day", "last_day")]
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("first_day", "last_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        (spans if existing_spans is None else spans.unionByName(existing_spans))
        .withColumn("opens", F.datediff("first_day", prev_max_end) > 1)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*SERIES_KEY, "run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("run")
    )


def with_adjacent_days(updated_days: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each updated day plus the previous and next days in `spans`, skipping any gaps.

    The updated day and the next are flagged `affected`. The previous day is only a baseline.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("first_day")
    day = F.col("quote_date")
    linked_spans = spans.withColumns(
        {
            "before": F.lag("last_day").over(window),
            "after": F.lead("first_day").over(window),
        }
    )
    prev_day = F.when(day > F.col("first_day"), day - 1).otherwise(F.col("before"))
    next_day = F.when(day < F.col("last_day"), day + 1).otherwise(F.col("after"))
    return (
        updated_days.join(linked_spans, SERIES_KEY)
        .where(day.between(F.col("first_day"), F.col("last_day")))
        .select(
            *SERIES_KEY,
            F.posexplode(F.array(prev_day, day, next_day)).alias("place", "quote_date"),
        )
        .dropna(subset="quote_date")
        .groupBy(*DAY_KEY)
        .agg((F.max("place") > 0).alias("affected"))
    )


def recompute_days(quotes: DataFrame, days: DataFrame) -> DataFrame:
    """Recompute mart rows from quotes alone for the days `with_adjacent_days` flagged `affected`."""
    counts = materialize(daily_price_counts(quotes).join(days, DAY_KEY))
    metrics = day_over_day_change(price_statistics(counts, [*DAY_KEY, "affected"]))
    return metrics.where("affected").drop("affected")


def revise_days(
    mart: DataFrame, quotes: DataFrame, updated_days: DataFrame
) -> DataFrame:
    """Return the mart rows to upsert after new quotes arrive for `updated_days`.

    Only those days are recomputed from `quotes` (`cause` "late"). The next day with data after
    each one, across any gap, keeps its metrics but gets a new `price_change` (`cause` "follows").
    """
    counts = daily_price_counts(quotes).join(updated_days, DAY_KEY)
    revised = price_statistics(counts).withColumn("revised", F.lit(True))
    unrevised = mart.join(updated_days, SERIES_KEY, "left_semi").join(
        updated_days, DAY_KEY, "left_anti"
    )
    is_prev_revised = F.lag("revised").over(daily_window())
    return (
        day_over_day_change(revised.unionByName(unrevised, allowMissingColumns=True))
        .withColumn(
            "cause", F.when(F.col("revised"), "late").when(is_prev_revised, "follows")
        )
        .where(F.col("cause").isNotNull())
        .select(*DAY_KEY, "n_sells", *MART_METRICS, "cause")
    )


def audit_mart(
    mart: DataFrame, quotes: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile the mart with the quotes, giving each day a `state`: missing, orphan, stale or ok."""
    agg_funcs = {"avg_sell": F.avg, "min_price": F.min, "max_price": F.max}
    recomputed = (
        drop_null_prices(quotes)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_sells"),
            *[func("sell").alias(c) for c, func in agg_funcs.items()],
        )
    )
    stored = mart.select(*DAY_KEY, "mart_id", F.struct(*agg_funcs).alias("stored"))
    within_tolerance = [
        F.abs(F.col(f"stored.{name}") - F.col(name)) <= tolerance for name in agg_funcs
    ]
    state = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("n_sells").isNull(), "orphan")
        .when(reduce(lambda left, right: left & right, within_tolerance), "ok")
        .otherwise("stale")
    )
    return recomputed.join(stored, DAY_KEY, "full").select(
        *DAY_KEY,
        state.alias("state"),
        "mart_id",
        F.col("stored.avg_sell").alias("stored_avg"),
        "avg_sell",
        F.coalesce("n_sells", F.lit(0)).alias("n_sells"),
    )


def rolling_volatility(
    quotes: DataFrame, size: int = ROLLING_WINDOW_SIZE, slicing: Slicing | None = None
) -> DataFrame:
    """Add the intraday percent change `step_pct` and `rolling_stddev` over `size` sell prices."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        is_window_full = F.lag("sell", size - 1).over(window).isNotNull()
        stddev = F.stddev_samp("sell").over(window.rowsBetween(1 - size, 0))
        return {
            "step_pct": pct_change(F.col("sell"), F.lag("sell").over(window)),
            "rolling_stddev": F.when(is_window_full, stddev),
        }

    sells = drop_null_prices(quotes)
    return with_bounded_window(
        sells,
        DAY_KEY,
        TIME_ORDER,
        build_window_columns,
        before=size - 1,
        slicing=slicing,
    )


def _mean_or_zero(col_name: str) -> Column:
    return F.coalesce(F.avg(col_name), F.lit(0.0))


def mean_pct_change(quotes: DataFrame) -> DataFrame:
    """Compute `price_change_avg`: each day's mean quote-to-quote percent change, or 0 if none."""
    by_day = rolling_volatility(quotes).groupBy(*DAY_KEY)
    return by_day.agg(_mean_or_zero("step_pct").alias("price_change_avg"))


def series_metrics(quotes: DataFrame) -> DataFrame:
    """Compute the mean, median, mean percent change and mean rolling stddev per instrument and day.

    Days that fit in one slice get their median in the same pass. Only larger days need ranking.
    """
    sells = drop_null_prices(quotes)
    slicing = Slicing(sells, DAY_KEY, TIME_ORDER, reach=ROLLING_WINDOW_SIZE - 1)
    metrics = (
        slicing.assign(rolling_volatility(quotes, slicing=slicing))
        .groupBy(*DAY_KEY)
        .agg(
            F.avg("sell").alias("mean_price"),
            F.median(F.when(~F.col("_long"), F.col("sell"))).alias("median_price"),
            _mean_or_zero("step_pct").alias("price_change_avg"),
            _mean_or_zero("rolling_stddev").alias("price_volatility_avg"),
        )
    )
    if not slicing.has_cuts:
        return metrics
    large_day_medians = exact_median(
        slicing.assign(sells).where("_long"), DAY_KEY, "sell", "ranked"
    )
    metrics = metrics.join(large_day_medians, DAY_KEY, "left")
    return metrics.withColumn(
        "median_price", F.coalesce("median_price", "ranked")
    ).drop("ranked")


def averaged_series_metrics(quotes: DataFrame) -> DataFrame:
    """Compute series metrics from daily averages, tagged `<instrument>_metrics` in `table_name`.

    Each day has one value, so the mean and median equal it and the change and volatility are 0.
    """
    return daily_average(quotes).select(
        F.concat("instrument", F.lit("_metrics")).alias("table_name"),
        "quote_date",
        F.col("avg_sell").alias("mean_price"),
        F.col("avg_sell").alias("median_price"),
        F.lit(0.0).alias("price_change_avg"),
        F.lit(0.0).alias("price_volatility_avg"),
    )


def union_tagged(
    tables: Mapping[str, DataFrame], tag_col: str = "table_name"
) -> DataFrame:
    """Union tables with the same schema, recording each row's source table in `tag_col`."""
    tagged_dfs = [
        df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)
