"""Load the quotes table from landed snapshots, from the raw log, or from CSV logs."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import parse_decimal
from quotemill.functions.times import (
    calendar_parts,
    format_stamp,
    parse_stamp,
    quote_date,
)
from quotemill.jobs.progress import iter_unprocessed_batches
from quotemill.operators.cleaning import (
    MAX_TEXT_LENGTHS,
    filter_accepted,
    validate_all_feed_records,
    validate_quotes,
    clean_quotes,
    filter_instruments,
    reject_where,
    rejected,
)
from quotemill.operators.incremental import loaded_keys, filter_new_quotes
from quotemill.operators.rows import (
    QUOTE_KEY,
    SERIES_KEY,
    first_per_key,
    bloom_prefilter,
)
from quotemill.operators.series import with_row_number
from quotemill.session import materialize
from quotemill.sinks.numbered import with_surrogate_ids
from quotemill.sinks.table import Table
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.csv_logs import LAYOUTS, LOG_ORDER, CsvFolder, read_logs
from quotemill.sources.feeds import project_raw

_RELOAD_LABEL = "reload-"


def get_new_quotes(
    validated_df: DataFrame, arrival_order: Sequence[str], quotes: Table
) -> DataFrame:
    """Return the first valid row per instrument and timestamp not in `quotes`, assigning `seq`."""
    order_by = [*arrival_order, "buy", "sell"]
    accepted_df = filter_accepted(validated_df).select(*QUOTE_KEY, *order_by)
    existing_keys = loaded_keys(
        bloom_prefilter(
            quotes.read_same_hours(accepted_df),
            accepted_df,
            [*SERIES_KEY, quote_date()],
        )
    )
    new_quotes = filter_new_quotes(
        first_per_key(accepted_df, QUOTE_KEY, order_by), existing_keys
    )
    return with_surrogate_ids(
        new_quotes, quotes, "seq", [*arrival_order, "ts", "instrument"]
    )


def _to_clean_log(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns({"stamp": format_stamp("ts"), **calendar_parts()})


def _with_arrival_no(df: DataFrame) -> DataFrame:
    numbered_df = with_row_number(df, SERIES_KEY, ["seq"], "arrival_no")
    return numbered_df.select(*QUOTE_KEY, "seq", "arrival_no", "buy", "sell")


def clean_raw_log(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse the full raw log into clean and rejected partitions, and return the rows of both."""
    table = warehouse.ensure_table("checked_quotes")
    outcome = F.when(F.isnull("reject_reason"), "clean").otherwise("rejected")
    table.replace(clean_quotes(raw).withColumn("outcome", outcome))
    return table.read().drop("outcome")


def run_etl(
    instruments: DataFrame, warehouse: Warehouse, source: str = "landing"
) -> DataFrame:
    """Log, clean and load the snapshots that landed since the last run. Returns the new quotes.

    To load externally recorded responses, adopt them as table "replies" and pass that as `source`.
    """
    ensure_table = warehouse.ensure_table
    quotes = ensure_table("quotes")
    commits = []
    for label, snapshots in iter_unprocessed_batches(
        warehouse, source, ensure_table("raw_log"), done_in=quotes
    ):
        records = project_raw(snapshots, keep_broken=True)
        records = materialize(validate_all_feed_records(records, instruments))
        raw_columns = {name: F.col(f"raw_{name}") for name in ("buy", "sell", "stamp")}
        ensure_table("raw_log").append(
            records.where(~F.col("broken")).withColumns(raw_columns), label
        )
        validated_df = records.where("wanted")
        ensure_table("rejected_records").append(rejected(validated_df), label)
        new_quotes = get_new_quotes(validated_df, ["poll_id"], quotes)
        ensure_table("clean_log").append(_to_clean_log(new_quotes), label)
        commits.append(quotes.append(new_quotes, label))
    return quotes.read_commits(commits).withColumns(calendar_parts())


def load_raw_log(
    raw: DataFrame, instruments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load missing quotes from the raw log and return them with a per-instrument `arrival_no`."""
    quotes = warehouse.ensure_table("quotes")
    validated_df = materialize(validate_quotes(filter_instruments(raw, instruments)))
    warehouse.ensure_table("rejected_raw").append_missing(rejected(validated_df))
    commit = quotes.append(get_new_quotes(validated_df, ["logged_at"], quotes))
    return _with_arrival_no(quotes.read_commits([commit]))


def reload_raw_csv(
    files: DataFrame | CsvFolder, instruments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Backfill missing quotes from raw CSV logs, assigning `seq` in log order.

    Records are deduplicated by instrument and timestamp, keeping the first valid one. Returns the
    new quotes with a per-instrument `arrival_no` and the `path` of their source log.
    """
    quotes = warehouse.ensure_table("quotes")
    clean_log = warehouse.ensure_table("clean_log")
    validated_df = validate_quotes(
        filter_instruments(read_logs(files, "raw"), instruments)
    )
    warehouse.ensure_table("rejected_csv").append_missing(rejected(validated_df))
    new_quotes = get_new_quotes(validated_df, LOG_ORDER, quotes)
    appended_df = quotes.read_commits(
        [quotes.append(new_quotes, _RELOAD_LABEL + secrets.token_hex(8))]
    )
    # This also covers earlier reloads that were interrupted before writing to the clean log.
    logged_labels = clean_log.labels()
    for commit in quotes.commits():
        if commit.label.startswith(_RELOAD_LABEL) and commit.label not in logged_labels:
            clean_log.append(_to_clean_log(quotes.read_commits([commit])), commit.label)
    numbered_df = _with_arrival_no(appended_df)
    return numbered_df.join(new_quotes.select("seq", "path"), "seq").select(
        *numbered_df.columns, "path"
    )


def bulk_append(
    files: DataFrame | CsvFolder,
    warehouse: Warehouse,
    table: str = "quotes",
    load_id: str = "",
) -> DataFrame:
    """Atomically append all valid records from the clean CSV logs, including duplicates.

    `seq` is assigned in log order. Passing a `load_id` makes the load idempotent. Returns the
    appended quotes.
    """
    quotes = warehouse.ensure_table(table)
    records = read_logs(files, "clean")
    parsed_ts = parse_stamp(F.col("stamp"))
    validated_df = validate_quotes(
        records, parsed_ts, parse_decimal, prices_required=False
    )
    is_invalid_instrument = F.isnull("instrument") | (
        F.length("instrument") > MAX_TEXT_LENGTHS["instrument"]
    )
    validated_df = reject_where(validated_df, is_invalid_instrument, "bad_instrument")
    has_valid_field_count = F.col("n_fields").eqNullSafe(len(LAYOUTS["clean"]))
    validated_df = materialize(
        reject_where(validated_df, ~has_valid_field_count, "bad_field_count")
    )
    warehouse.ensure_table("rejected_csv").append_missing(rejected(validated_df))
    accepted_df = filter_accepted(validated_df).select(
        *LOG_ORDER, *QUOTE_KEY, "buy", "sell"
    )
    numbered_df = with_surrogate_ids(accepted_df, quotes, "seq", LOG_ORDER)
    return quotes.read_commits([quotes.append(numbered_df, load_id)])
