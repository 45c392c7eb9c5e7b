"""Jobs that create or rewrite tables. The old version stays readable until the new one commits."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from quotemill.functions.times import quote_date
from quotemill.operators.cleaning import route_by_instrument
from quotemill.operators.history import failure_replies, history_json
from quotemill.operators.incremental import combine_histories, deduplicate_quotes
from quotemill.sinks.archive import VERSION_COLUMNS, read_archive
from quotemill.sinks.warehouse import Warehouse

UNREADABLE_HISTORY_MESSAGE = "The price history could not be read"


def ensure_tables(
    warehouse: Warehouse, tables: str = "quotes,legacy_quotes,daily_mart"
) -> dict[str, str]:
    """Create each table in the comma-separated list if it does not exist.

    Existing tables are not modified. An unknown name raises an error before anything is created.
    Returns a mapping from table name to "created" or "kept".
    """
    tables_by_name = {name: warehouse.ensure_table(name) for name in tables.split(",")}
    return {
        name: "created" if table.create() else "kept"
        for name, table in tables_by_name.items()
    }


def _rewrite_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    table = warehouse.ensure_table(name)
    table.replace(df)
    return table.read()


def write_clustered(quotes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write quotes partitioned by date and sorted by sell price for data skipping on either."""
    return _rewrite_table(
        warehouse, "clustered_quotes", quotes.withColumn("quote_date", quote_date())
    )


def route_raw_log(
    raw: DataFrame, instruments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the raw rows of tracked instruments, partitioned by instrument kind."""
    return _rewrite_table(
        warehouse, "routed_quotes", route_by_instrument(raw, instruments)
    )


def compact_quotes(quotes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write quotes without the duplicates from repeated loads, flagging conflicting prices."""
    return _rewrite_table(warehouse, "compacted_quotes", deduplicate_quotes(quotes))


def repair_quotes(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the quotes table in place so that downstream jobs see no duplicates.

    The `seq` of a removed duplicate is never reused.
    """
    quotes = warehouse.ensure_table("quotes")
    quotes.last_id("seq")
    return _rewrite_table(warehouse, "quotes", deduplicate_quotes(quotes.read()))


def compact_archives(archive: Warehouse) -> None:
    """Rewrite both archives without their outdated versions, which `superseded` then lists."""
    for name, version_columns in VERSION_COLUMNS.items():
        _rewrite_table(
            archive, name, read_archive(archive.ensure_table(name), version_columns)
        )


def migrate_legacy_quotes(
    quotes: DataFrame, legacy: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Combine live and legacy quotes into one history table, tagged by origin."""
    return _rewrite_table(
        warehouse, "combined_quotes", combine_histories(quotes, legacy)
    )


def answer_history_requests(
    requests: DataFrame, legacy: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write a JSON response for each requested instrument and day.

    If the history cannot be read, write an error response for each request before re-raising, so
    that callers never see a stale response.
    """
    try:
        return _rewrite_table(
            warehouse, "history_replies", history_json(requests, legacy)
        )
    except (Py4JJavaError, PySparkException):
        _rewrite_table(
            warehouse,
            "history_replies",
            failure_replies(requests, UNREADABLE_HISTORY_MESSAGE),
        )
        raise
