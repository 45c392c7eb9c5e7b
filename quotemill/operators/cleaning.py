"""Parse raw text into typed quotes. Invalid rows get a `reject_reason` and never fail a job."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.prices import parse_price
from quotemill.functions.times import calendar_parts, normalize_stamp, parse_stamp
from quotemill.operators.rows import (
    SERIES_KEY,
    prepare_for_skew_join,
    require_columns,
    with_columns_evaluated_once,
)

# Maximum string lengths that the quote tables accept.
MAX_TEXT_LENGTHS = {"instrument": 10, "stamp": 20}


def filter_instruments(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep rows whose code exactly matches a tracked instrument."""
    return df.join(instruments.where("tracked"), SERIES_KEY, "left_semi").select(
        *df.columns
    )


def with_tracked(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add `tracked`, which is false for null, unknown and untracked codes."""
    tracked = instruments.where("tracked").select("instrument", "tracked")
    return df.join(tracked, SERIES_KEY, "left").fillna({"tracked": False})


def route_by_instrument(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep rows for tracked instruments, adding the instrument's kind as `route`."""
    routes = instruments.where("tracked").select(
        "instrument", F.col("kind").alias("route")
    )
    return df.join(routes, SERIES_KEY).select("route", *df.columns)


def validate_quotes(
    df: DataFrame,
    ts: Column | None = None,
    parser: Callable[[Column], Column] = parse_price,
    prices_required: bool = True,
) -> DataFrame:
    """Parse `buy`, `sell` and `stamp` strings into `buy`, `sell` and `ts`; add `reject_reason`.

    The original strings are kept as `raw_buy`, `raw_sell` and `raw_stamp`. Pass `ts` when the
    timestamp is already known or needs stricter parsing than a logged `stamp`.
    """
    if ts is None:
        ts = parse_stamp(normalize_stamp(F.col("stamp")))
    with_raw = df.withColumns(
        {f"raw_{name}": F.col(name) for name in ("buy", "sell", "stamp")}
    )
    parsed = with_columns_evaluated_once(
        with_raw, ts=ts, buy=parser(F.col("buy")), sell=parser(F.col("sell"))
    )
    reason = F.when(F.col("ts").isNull(), "bad_stamp")
    for side in ("buy", "sell"):
        is_expected = F.col(f"raw_{side}").isNotNull() | prices_required
        reason = reason.when(is_expected & F.col(side).isNull(), f"bad_{side}")
    return parsed.drop("stamp").withColumn("reject_reason", reason)


def reject_where(validated: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Reject rows that match `condition`, overwriting any existing `reject_reason`."""
    return validated.withColumn(
        "reject_reason", F.when(condition, reason).otherwise(F.col("reject_reason"))
    )


def validate_all_feed_records(records: DataFrame, instruments: DataFrame) -> DataFrame:
    """Validate all feed records, flagging tracked instruments and corrupt payloads as `wanted`."""
    validated = validate_quotes(
        with_tracked(records, instruments), ts=F.col("captured_at")
    )
    validated = validated.withColumn("wanted", F.col("tracked") | F.col("broken")).drop(
        "tracked"
    )
    return reject_where(validated, F.col("broken"), "broken_payload")


def validate_feed_records(records: DataFrame, instruments: DataFrame) -> DataFrame:
    """Validate feed records for tracked instruments. Corrupt payloads are kept as rejected rows."""
    return (
        validate_all_feed_records(records, instruments)
        .where("wanted")
        .drop("wanted", "broken")
    )


def with_integer_prices(
    validated: DataFrame, convert: Callable[[Column], Column]
) -> DataFrame:
    """Add integer `sell_price` and `buy_price`, rejecting rows where either is out of range."""
    converted = validated.withColumns(
        {f"{side}_price": convert(F.col(side)) for side in ("sell", "buy")}
    )
    is_out_of_range = F.col("sell_price").isNull() | F.col("buy_price").isNull()
    return reject_where(
        converted, F.col("reject_reason").isNull() & is_out_of_range, "out_of_range"
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return validated.where(F.col("reject_reason").isNotNull())


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Return every raw row with typed values and calendar fields, which are null if rejected."""
    is_valid = F.col("reject_reason").isNull()
    text_columns = ["instrument", "raw_buy", "raw_sell", "raw_stamp", "reject_reason"]
    stamp = F.when(is_valid, normalize_stamp(F.col("raw_stamp"))).alias("stamp")
    typed_columns = [
        F.when(is_valid, F.col(name)).alias(name) for name in ("ts", "buy", "sell")
    ]
    return (
        validate_quotes(raw)
        .select(*text_columns, stamp, *typed_columns)
        .withColumns(calendar_parts())
    )


def conform_columns(
    df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns are null unless `required`."""
    input_columns = require_columns(df, *required).columns
    values = {
        name: F.col(name) if name in input_columns else F.lit(None)
        for name in schema.names
    }
    return df.select([values[f.name].cast(f.dataType).alias(f.name) for f in schema])


def check_constraints(
    df: DataFrame,
    not_null: Sequence[str] = ("instrument", "buy", "sell", "stamp"),
    max_length: Mapping[str, int] = MAX_TEXT_LENGTHS,
    unique: Sequence[str] = ("instrument", "stamp"),
) -> DataFrame:
    """Return one row per input row and violated `rule`. Keys with a null are never duplicates."""
    duplicate_keys = (
        df.dropna(subset=list(unique))
        .groupBy(*unique)
        .agg((F.count("*") > 1).alias("_repeated"))
        .where("_repeated")
    )
    rules = {
        **{f"{name}_null": F.col(name).isNull() for name in not_null},
        **{
            f"{name}_too_long": F.length(name) > limit
            for name, limit in max_length.items()
        },
        "duplicate_key": F.col("_repeated"),
    }
    violations = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return (
        df.join(prepare_for_skew_join(duplicate_keys), list(unique), "left")
        .select(F.explode(violations).alias("rule"), *df.columns)
        .where(F.col("rule").isNotNull())
    )
