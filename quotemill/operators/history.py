"""Quote lookups: latest quotes, full history and point-in-time prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import both_prices_known, price_changed
from quotemill.functions.times import ISO_FORMAT, quote_date, seconds_between
from quotemill.operators.rows import (
    DAY_KEY,
    SERIES_KEY,
    TIME_ORDER,
    prepare_for_skew_join,
    top_per_key,
)
from quotemill.operators.series import (
    WHOLE_SERIES,
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)

NO_DATA_REPLY = '{"status":"error","message":"No data found"}'


def latest_by_time(quotes: DataFrame, n: int = 2) -> DataFrame:
    """Return each instrument's `n` latest quotes by event time; `place` 1 is the latest."""
    return top_per_key(quotes, SERIES_KEY, [F.desc(name) for name in TIME_ORDER], n)


def latest_by_arrival(quotes: DataFrame, n: int = 2) -> DataFrame:
    """Return each instrument's `n` last-inserted quotes, with `seconds_behind` its latest `ts`."""
    latest_timestamps = quotes.groupBy(*SERIES_KEY).agg(F.max("ts").alias("newest_ts"))
    seconds_behind = seconds_between("ts", "newest_ts").alias("seconds_behind")
    return (
        top_per_key(quotes, SERIES_KEY, [F.desc("seq")], n)
        .join(latest_timestamps, SERIES_KEY)
        .select("instrument", "place", "seq", "ts", "buy", "sell", seconds_behind)
    )


def latest_pair(
    quotes: DataFrame,
    order_cols: Sequence[str] = tuple(TIME_ORDER),
    require_previous: bool = True,
) -> DataFrame:
    """Return each instrument's latest quote, the previous one as `prev_*`, and a `changed` flag."""
    quote_cols = ["seq", "ts", "buy", "sell"]
    newest_first = [F.desc(name) for name in order_cols]
    window = Window.partitionBy(*SERIES_KEY).orderBy(*newest_first)
    pairs = (
        top_per_key(
            quotes.select(*SERIES_KEY, *quote_cols), SERIES_KEY, newest_first, 2
        )
        .withColumns({f"prev_{name}": F.lead(name).over(window) for name in quote_cols})
        .where(F.col("place") == 1)
        .drop("place")
        .withColumn("changed", price_changed())
    )
    return pairs.where(F.col("prev_seq").isNotNull()) if require_previous else pairs


def latest_legacy_pair(legacy: DataFrame) -> DataFrame:
    """Apply `latest_pair` to legacy integer quotes in insertion order; `prev_*` may be null."""
    column_mapping = {"legacy_id": "seq", "sell_price": "sell", "buy_price": "buy"}
    return latest_pair(
        legacy.withColumnsRenamed(column_mapping), ["seq"], require_previous=False
    )


def _with_recency_rank(legacy: DataFrame) -> DataFrame:
    return legacy.withColumn("recency", F.bitwise_not("legacy_id"))


def price_history(legacy: DataFrame) -> DataFrame:
    """Return all rows in reverse insertion order, with `row_no` for pagination."""
    numbered = with_row_number(_with_recency_rank(legacy), [], ["recency"], "row_no")
    return numbered.select("row_no", *legacy.columns).orderBy("row_no")


def _requested_days(requests: DataFrame) -> DataFrame:
    return requests.select(*DAY_KEY).dropna().distinct()


def _filter_quotes_by_day(days: DataFrame, legacy: DataFrame) -> DataFrame:
    dated_quotes = legacy.withColumn("quote_date", quote_date())
    return dated_quotes.join(prepare_for_skew_join(days), DAY_KEY, "left_semi")


def _reply_columns() -> list[Column]:
    quote = F.struct(
        F.col("legacy_id").alias("id"),
        F.col("ts").alias("timestamp"),
        "sell_price",
        "buy_price",
    )
    data = F.sort_array(F.collect_list(quote), asc=False).alias("data")
    response = F.struct(F.lit("success").alias("status"), data)
    document = F.to_json(response, {"timestampFormat": ISO_FORMAT})
    return [F.count("*").alias("n_rows"), document.alias("document")]


def history_json(requests: DataFrame, legacy: DataFrame) -> DataFrame:
    """Build one JSON response per requested instrument and day: its quotes, or an error if none.

    Each response must fit in a single column value. Use `history_pages` for high-volume days.
    """
    days = _requested_days(requests)
    responses = (
        _filter_quotes_by_day(days, legacy).groupBy(*DAY_KEY).agg(*_reply_columns())
    )
    return days.join(responses, DAY_KEY, "left").select(
        *DAY_KEY,
        F.when(F.col("n_rows") > 0, "success").otherwise("error").alias("status"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("document", F.lit(NO_DATA_REPLY)).alias("document"),
    )


def failure_replies(requests: DataFrame, message: str) -> DataFrame:
    """Build error responses with the `history_json` schema for when the history cannot be read."""
    response = F.struct(F.lit("error").alias("status"), F.lit(message).alias("message"))
    columns = {"status": response["status"], "n_rows": F.lit(0).cast("bigint")}
    return _requested_days(requests).withColumns(
        columns | {"document": F.to_json(response)}
    )


def history_pages(
    requests: DataFrame, legacy: DataFrame, page_size: int = 100
) -> DataFrame:
    """Paginate all quotes for the requested days into JSON responses of up to `page_size` quotes."""
    quotes = _with_recency_rank(
        _filter_quotes_by_day(_requested_days(requests), legacy)
    )
    numbered = with_running_aggregates(
        quotes,
        DAY_KEY,
        ["recency"],
        row_no=RunningAggregate(F.sum, F.lit(1)),
        day_rows=RunningAggregate(F.sum, F.lit(1), WHOLE_SERIES),
    )
    page_no = F.ceil(F.col("row_no") / page_size).alias("page_no")
    n_pages = F.ceil(F.col("day_rows") / page_size).alias("n_pages")
    return numbered.groupBy(*DAY_KEY, page_no, n_pages).agg(*_reply_columns())


def with_quote_as_of(
    df: DataFrame, quotes: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """As-of join on `keys`: add the latest quote at or before `time_col` as struct `in_force`.

    Both inputs are unioned into one timeline, so each row of `df` matches at most one quote.
    """
    lookup_events = df.select(
        *keys,
        F.col(time_col).alias("_at"),
        F.lit(True).alias("_asks"),
        F.col(id_col).alias("_id"),
        F.struct(*df.columns).alias("_probe"),
    )
    quote_events = quotes.select(
        *keys,
        F.col("ts").alias("_at"),
        F.lit(False).alias("_asks"),
        F.col("seq").alias("_id"),
        "buy",
        "sell",
    )
    quote = F.when(
        ~F.col("_asks"), F.struct(F.col("_at").alias("ts"), "_id", "buy", "sell")
    )
    timeline = lookup_events.unionByName(quote_events, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline, keys, ["_at", "_asks", "_id"], in_force=RunningAggregate(F.max, quote)
    )
    return forward_filled.where("_asks").select("_probe.*", "in_force")


def price_as_of(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest two-sided quote as of each request's time, with no staleness limit."""
    two_sided_quotes = quotes.where(both_prices_known())
    return with_quote_as_of(
        requests, two_sided_quotes, SERIES_KEY, "requested_at", "request_id"
    ).select(
        "request_id",
        "instrument",
        "requested_at",
        "in_force.ts",
        "in_force.buy",
        "in_force.sell",
        seconds_between("in_force.ts", "requested_at").alias("age_seconds"),
    )
