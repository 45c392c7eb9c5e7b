"""The hourly cycle: land, load, update the mart, check for alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.jobs.alerts import get_latest_price_changes, newest_quotes
from quotemill.jobs.collect import land_feeds
from quotemill.jobs.load import run_etl
from quotemill.jobs.marts import sell_days, update_mart
from quotemill.jobs.progress import get_backlog
from quotemill.operators.rows import DAY_KEY, SERIES_KEY
from quotemill.session import materialize
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.transport import Transport


def run_full_cycle(
    polls: DataFrame,
    transport: Transport,
    instruments: DataFrame,
    warehouse: Warehouse,
    clock: datetime,
) -> DataFrame:
    """Run all four stages in order and return a per-instrument report.

    Each stage reads the previous stage's stored output and resumes where it stopped. `n_added` is
    the cumulative count of quotes loaded from feeds, so interruptions do not affect the report.
    """
    land_feeds(polls, transport, warehouse)
    run_etl(instruments, warehouse)
    update_mart(warehouse, clock)
    return _build_report(warehouse, _record_alerts(warehouse))


def _record_alerts(warehouse: Warehouse) -> DataFrame:
    alerts = warehouse.ensure_table("price_alerts")
    changes = get_latest_price_changes(newest_quotes(warehouse))
    alerts.append(changes.join(alerts.read_same_hours(changes), "seq", "left_anti"))
    return changes


def _update_quote_totals(warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return `n_added` and `n_quotes` for each instrument."""
    quotes = warehouse.ensure_table("quotes")
    totals = warehouse.ensure_table("quote_totals")
    if backlog := get_backlog(warehouse, "quotes", totals):
        previous_totals = totals.read()
        uncounted_df = backlog.appended
        if uncounted_df is None:
            previous_totals = previous_totals.withColumn("n_quotes", F.lit(0))
            uncounted_df = quotes.read()
        feed_quotes = quotes.read_commits(
            [c for c in backlog.commits if c.label.startswith("landing-")]
        )
        counts = previous_totals.union(
            feed_quotes.select(*SERIES_KEY, F.lit(1), F.lit(0))
        )
        counts = counts.union(uncounted_df.select(*SERIES_KEY, F.lit(0), F.lit(1)))
        totals.replace(
            counts.groupBy(*SERIES_KEY).sum().toDF(*counts.columns), backlog.label
        )
    return totals.read().where(F.col("n_quotes") > 0)


def _build_report(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    n_days = F.sum(F.datediff("last_day", "first_day") + 1).alias("mart_days")
    grouped_ranges = sell_days(warehouse).groupBy(*SERIES_KEY)
    last_days = materialize(
        grouped_ranges.agg(n_days, F.max("last_day").alias("quote_date"))
    )
    mart = warehouse.ensure_table("daily_mart").read_same_days(last_days)
    daily_averages = mart.select(*DAY_KEY, F.col("avg_sell").alias("last_avg_sell"))
    return (
        _update_quote_totals(warehouse)
        .join(last_days.join(daily_averages, DAY_KEY, "left"), SERIES_KEY, "left")
        .join(
            changes.select(*SERIES_KEY, F.col("changed").alias("alerted")),
            SERIES_KEY,
            "left",
        )
        .fillna({"mart_days": 0, "alerted": False})
        .select(
            "instrument", "n_added", "n_quotes", "mart_days", "last_avg_sell", "alerted"
        )
    )
