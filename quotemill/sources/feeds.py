"""Readers for feed payloads: JSON arrays with one object per instrument.

A *snapshot* is a successful poll whose body is a non-empty array of objects. Each reader declares
only the fields that it needs, and the JSON parser skips the rest.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import snapshot_time
from quotemill.functions.prices import default_missing_price
from quotemill.functions.times import format_stamp
from quotemill.operators.rows import last_per_key, with_columns_evaluated_once
from quotemill.session import configure_session
from quotemill.sources.transport import is_success_status

# The keys of a feed record, in the order that feeds send them.
FEED_FIELDS = (
    "GoldType",
    "GoldCode",
    "Buy",
    "Sell",
    "TimeUpdate",
    "BuyChange",
    "SellChange",
    "PresentDate",
    "FxAsk",
    "FxBid",
    "Bid",
    "Ask",
    "QtyBid",
    "QtyAsk",
    "Discount",
    "Premium",
    "Increment",
    "SourcePrice",
    "StrTimeUpdate",
)
NUMBER_FIELDS = ("BuyChange", "SellChange")
QUOTE_RECORD = "struct<GoldType string, Buy string, Sell string>"
MALFORMED_ITEM_NO = -1

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Spark's parser normalizes numbers (e.g. 1.50 to 1.5), so each number is first quoted and prefixed
# with this marker: a pair of Unicode noncharacters, which should not occur in interchanged text.
_NUMBER_MARKER = "\ufdd0\ufdd1"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'


def with_records(
    polls: DataFrame, record_schema: str = QUOTE_RECORD, mark_numbers: bool = False
) -> DataFrame:
    """Parse `body` into `records`, which is null unless the body is exactly one array of objects.

    With `mark_numbers`, `extract_source_text` recovers a string field's original text.
    """
    body = (
        F.regexp_replace("body", _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
        if mark_numbers
        else "body"
    )
    # On its own, `from_json` would accept a bare object and ignore text after the array. Wrapping
    # the body in an envelope with a trailing sentinel array rejects both cases.
    envelope = F.concat(
        F.lit('{"arrays":['), body, F.lit(f',[{{"GoldType":"{_NUMBER_MARKER}"}}]]}}')
    )
    envelope_schema = f"arrays array<array<{record_schema}>>, unparsed string"
    records = F.get("_frame.arrays", 0)
    sentinel = F.get(F.get("_frame.arrays", 1), 0)
    is_valid = (
        F.col("_frame.unparsed").isNull()
        & (sentinel["GoldType"].cast("string") == _NUMBER_MARKER)
        & F.forall(records, lambda record: record.isNotNull())
    )
    parsed = polls.withColumn(
        "_frame", F.from_json(envelope, envelope_schema, _STRICT_JSON)
    )
    return with_columns_evaluated_once(parsed, records=F.when(is_valid, records)).drop(
        "_frame"
    )


def extract_source_text(field: Column) -> Column:
    """Strip number markers, returning a string's text or compact JSON for any other value."""
    unquoted = F.regexp_replace(
        field, f'"{_NUMBER_MARKER}([^"]*)"|\\A{_NUMBER_MARKER}', "$1"
    )
    return F.when(field.contains(_NUMBER_MARKER), unquoted).otherwise(field)


def drop_empty_snapshots(polls: DataFrame) -> DataFrame:
    """Keep only the polls that are snapshots, adding `records` and `n_records`."""
    parsed = with_records(polls.where(is_success_status()))
    return parsed.withColumn("n_records", F.size("records")).where(
        F.col("n_records") > 0
    )


def explode_feed_records(
    polls: DataFrame,
    record_schema: str = QUOTE_RECORD,
    keep_broken: bool = False,
    mark_numbers: bool = False,
) -> DataFrame:
    """Explode each snapshot into one row per `record`, with a 0-based `item_no`.

    With `keep_broken`, a malformed body yields one null record at `MALFORMED_ITEM_NO`.
    """
    responses = polls.where(is_success_status() & F.col("body").isNotNull())
    predicate = F.size("records") > 0
    if keep_broken:
        predicate |= F.col("records").isNull()
    items = F.posexplode_outer("records").alias("item_no", "record")
    return (
        with_records(responses, record_schema, mark_numbers)
        .where(predicate)
        .select("poll_id", "feed_id", "captured_at", items)
        .fillna({"item_no": MALFORMED_ITEM_NO})
    )


def _select_quote_text(records: DataFrame, buy: Column, sell: Column) -> DataFrame:
    return records.select(
        "poll_id",
        "feed_id",
        "item_no",
        "captured_at",
        extract_source_text(F.col("record")["GoldType"]).alias("instrument"),
        extract_source_text(buy).alias("buy"),
        extract_source_text(sell).alias("sell"),
        format_stamp("captured_at").alias("stamp"),
        F.isnull("record").alias("broken"),
    )


def project_raw(polls: DataFrame, keep_broken: bool = False) -> DataFrame:
    """Project records to raw strings: `instrument`, `buy`, `sell` and `stamp` (capture time)."""
    records = explode_feed_records(polls, keep_broken=keep_broken, mark_numbers=True)
    return _select_quote_text(records, F.col("record.Buy"), F.col("record.Sell"))


def project_raw_with_defaults(polls: DataFrame, keep_broken: bool = False) -> DataFrame:
    """Project records like `project_raw`, defaulting omitted prices to "0"."""
    records = explode_feed_records(
        polls, "map<string, string>", keep_broken, mark_numbers=True
    )
    buy, sell = (default_missing_price(F.col("record"), key) for key in ("Buy", "Sell"))
    return _select_quote_text(records, buy, sell)


def latest_snapshot(polls: DataFrame) -> DataFrame:
    """Return the raw quotes in each feed's latest snapshot, ignoring failed or empty polls."""
    snapshots = with_records(polls.where(is_success_status()), mark_numbers=True).where(
        "size(records) > 0"
    )
    snapshots = snapshots.select("poll_id", "feed_id", "captured_at", "records")
    latest = last_per_key(snapshots, ["feed_id"], ["captured_at", "poll_id"])
    records = latest.select("*", F.posexplode("records").alias("item_no", "record"))
    return _select_quote_text(records, F.col("record.Buy"), F.col("record.Sell"))


def read_snapshots(polls: DataFrame) -> DataFrame:
    """Parse `FEED_FIELDS` into snake_case columns. A malformed body yields one `corrupt` row."""
    fields = []
    for key in FEED_FIELDS:
        field = F.col("record")[key]
        number_text = F.when(
            field.startswith(_NUMBER_MARKER),
            F.substr(field, F.lit(len(_NUMBER_MARKER) + 1)),
        )
        value = (
            number_text.try_cast("double")
            if key in NUMBER_FIELDS
            else extract_source_text(field)
        )
        fields.append(value.alias(re.sub(r"\B(?=[A-Z])", "_", key).lower()))
    record_schema = f"struct<{', '.join(f'{key} string' for key in FEED_FIELDS)}>"
    records = explode_feed_records(
        polls, record_schema, keep_broken=True, mark_numbers=True
    )
    return records.select(
        "poll_id", "item_no", F.isnull("record").alias("corrupt"), *fields
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    type_expr = F.when(spark_type == "VOID", "null")
    for name in ("string", "boolean", "array", "object"):
        type_expr = type_expr.when(spark_type.startswith(name.upper()), name)
    return type_expr.otherwise("number")


def read_snapshot_files(spark: SparkSession, folder: str, feed_id: int) -> DataFrame:
    """Read one feed's `...<timestamp>.json` files as polls, using the timestamp as `poll_id`."""
    files = configure_session(spark).read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    missing_timestamp_error = F.raise_error(
        F.concat(F.lit("no capture stamp in the name of "), path)
    )
    captured_at = F.coalesce(
        snapshot_time("_metadata.file_name"), missing_timestamp_error
    )
    return files.select(
        format_stamp(captured_at).cast("bigint").alias("poll_id"),
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        path.alias("url"),
        captured_at.alias("captured_at"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
