"""The catalog of warehouse tables."""

from pyspark.sql import SparkSession

from quotemill import schemas
from quotemill.sinks.csv_log import CsvLog
from quotemill.sinks.table import Table, TableSpec

_DAY_KEY_SCHEMA = "instrument string, quote_date date"
_DAY_ORDER = ("quote_date", "instrument")
# Clustering by time avoids one small file per task in every partition and enables data skipping.
_DAILY_LAYOUT = {
    "key": ("instrument", "quote_date"),
    "weekly": "quote_date",
    "cluster": _DAY_ORDER,
}
_QUOTES_SPEC = TableSpec(schemas.QUOTES, weekly="ts", cluster=("ts", "seq"))
_SNAPSHOT_SCHEMA = f"name string, {schemas.FEED_POLLS}, n_records int"
_MESSAGE_SCHEMA = "alert_id bigint, channel string, message string"
_CLOSED_DAY_SCHEMA = (
    f"{_DAY_KEY_SCHEMA}, closed_seq bigint, n_sells bigint, {schemas.PRICE_STATISTICS}"
)
_DATE_RANGES_SPEC = TableSpec("instrument string, first_day date, last_day date")
_REJECT_SCHEMA = "instrument string, raw_buy string, raw_sell string, raw_stamp string, reject_reason string"

TABLES = {
    # Raw ingested data.
    "landing": TableSpec(_SNAPSHOT_SCHEMA, weekly="captured_at"),
    "replies": TableSpec(schemas.FEED_POLLS, weekly="captured_at"),
    "feed_archive": TableSpec(_SNAPSHOT_SCHEMA, key=("name",), weekly="captured_at"),
    "newest_snapshots": TableSpec("feed_id bigint, captured_at timestamp"),
    "pages": TableSpec(
        f"{schemas.PAGE_REQUESTS}, tries int, status int, outcome string, "
        "html string, error string, lane int",
        weekly="fetched_at",
        optional=("lane",),
    ),
    "snapshot_files": TableSpec(
        "path string, name string, ts timestamp, state string, n_candidates bigint, "
        "n_rejected bigint, n_added bigint, max_sell double"
    ),
    "exported_files": TableSpec(
        "kind string, name string, n_bytes bigint, sha256 string"
    ),
    "csv_archive": TableSpec(
        "name string, file_id bigint, modified_at timestamp, content string",
        key=("name",),
    ),
    # Quotes.
    "quotes": _QUOTES_SPEC,
    "legacy_quotes": TableSpec(
        schemas.LEGACY_QUOTES, weekly="ts", cluster=("ts", "legacy_id")
    ),
    "newest_quotes": TableSpec(schemas.QUOTES),
    "quotes_sell_days": _DATE_RANGES_SPEC,
    "quote_totals": TableSpec("instrument string, n_added bigint, n_quotes bigint"),
    "checked_quotes": TableSpec(
        f"outcome string, {_REJECT_SCHEMA}, stamp string, ts timestamp, buy double, sell double, "
        "day int, month int, year int, hour int, minute int, second int",
        split="outcome",
    ),
    "routed_quotes": TableSpec(f"route string, {schemas.RAW_QUOTES}", split="route"),
    "clustered_quotes": TableSpec(
        f"{schemas.QUOTES}, quote_date date",
        split="quote_date",
        cluster=("sell", "seq"),
    ),
    "curve_quotes": TableSpec(
        f"{schemas.QUOTES}, curve bigint", cluster=("curve", "seq")
    ),
    "load_attempts": TableSpec(
        "attempt_no int, outcome string, n_offered bigint, n_null bigint, n_too_long bigint"
    ),
    "compacted_quotes": TableSpec(
        f"{schemas.QUOTES}, n_copies bigint, conflict boolean",
        weekly="ts",
        cluster=("ts", "seq"),
    ),
    "combined_quotes": TableSpec(
        "instrument string, ts timestamp, buy double, sell double, origin string, "
        "n_live bigint, n_legacy bigint",
        weekly="ts",
        cluster=("ts", "instrument"),
    ),
    # Quarantine.
    "rejected_records": TableSpec(f"poll_id bigint, item_no int, {_REJECT_SCHEMA}"),
    "rejected_collected": TableSpec(f"poll_id bigint, item_no int, {_REJECT_SCHEMA}"),
    "rejected_files": TableSpec(
        f"path string, name string, item_no int, {_REJECT_SCHEMA}"
    ),
    "refused_quotes": TableSpec(f"logged_at timestamp, {_REJECT_SCHEMA}"),
    "rejected_raw": TableSpec(f"logged_at timestamp, {_REJECT_SCHEMA}"),
    "rejected_csv": TableSpec(f"file_id bigint, record_no int, {_REJECT_SCHEMA}"),
    "rejected_pages": TableSpec(
        "fetch_id bigint, instrument string, ts timestamp, reject_reason string"
    ),
    # Data marts and query responses.
    "daily_mart": TableSpec(schemas.DAILY_MART, **_DAILY_LAYOUT),
    "series_metrics": TableSpec(
        "metric_id bigint, table_name string, quote_date date, mean_price double, "
        "median_price double, price_change_avg double, price_volatility_avg double, "
        "created_at timestamp",
        key=("table_name", "quote_date"),
        weekly="quote_date",
        cluster=("quote_date", "table_name"),
    ),
    "history_replies": TableSpec(
        f"{_DAY_KEY_SCHEMA}, status string, n_rows bigint, document string"
    ),
    # Alerts.
    "price_alerts": TableSpec(
        f"{schemas.QUOTES}, prev_buy double, prev_sell double, buy_delta double, "
        "sell_delta double, local_time string",
        weekly="ts",
        cluster=("ts", "seq"),
    ),
    "announced_quotes": TableSpec(schemas.QUOTES),
    # Alert IDs are assigned in time order, so the rows are already clustered.
    "alert_outbox": TableSpec(
        f"{schemas.ALERT_OUTBOX}, quote_ref string",
        weekly="ts",
        optional=("quote_ref",),
    ),
    "owed_alerts": TableSpec(
        "alert_id bigint, instrument string, ts timestamp, channel string, quote_ref string, "
        "message string"
    ),
    "delivery_log": TableSpec(
        f"{schemas.DELIVERY_LOG}, channel string, run_no int, set_aside boolean",
        optional=("channel", "run_no", "set_aside"),
    ),
    "parked_alerts": TableSpec(f"{_MESSAGE_SCHEMA}, parked_run int"),
    "dead_letters": TableSpec(
        f"{_MESSAGE_SCHEMA}, refused_run int, status int, error string"
    ),
    "channel_breakers": TableSpec(
        f"{_MESSAGE_SCHEMA}, since_run int, n_failures int, next_run int"
    ),
    # Streaming state and outputs.
    "ingested_quotes": TableSpec(
        "poll_id bigint, item_no int, instrument string, ts timestamp, buy double, sell double"
    ),
    "first_seen": TableSpec(
        "instrument string, ts timestamp, logged_at timestamp, buy string, sell string",
        weekly="ts",
        cluster=("ts", "instrument"),
    ),
    "early_hours": TableSpec("hour bigint"),
    "price_counts": TableSpec(
        f"{_DAY_KEY_SCHEMA}, sell double, n bigint",
        weekly="quote_date",
        cluster=(*_DAY_ORDER, "sell"),
    ),
    "daily_stats": TableSpec(
        f"{_DAY_KEY_SCHEMA}, n_sells bigint, {schemas.PRICE_STATISTICS}",
        **_DAILY_LAYOUT,
    ),
    "day_closers": TableSpec("quote_date date, closed_seq bigint"),
    "arrived_prices": TableSpec(
        f"{_DAY_KEY_SCHEMA}, sell double, late boolean, n bigint, ts timestamp",
        weekly="quote_date",
        cluster=(*_DAY_ORDER, "sell"),
    ),
    "closed_days": TableSpec(_CLOSED_DAY_SCHEMA, **_DAILY_LAYOUT),
    "corrected_days": TableSpec(_CLOSED_DAY_SCHEMA, **_DAILY_LAYOUT),
    "quote_stretches": TableSpec(
        "instrument string, first_tick bigint, last_tick bigint, last_seq bigint, clock bigint"
    ),
    "silence_alerts": TableSpec(
        "instrument string, last_seq bigint, last_ts timestamp, state string, resumed_at timestamp",
        key=("instrument", "last_ts"),
        weekly="last_ts",
        cluster=("last_ts", "instrument"),
    ),
    "live_quotes": _QUOTES_SPEC,
    "live_quotes_sell_days": _DATE_RANGES_SPEC,
    "live_mart": TableSpec(
        f"{_DAY_KEY_SCHEMA}, {schemas.PRICE_STATISTICS}, price_change double, n_sells bigint",
        **_DAILY_LAYOUT,
    ),
    "last_quotes": TableSpec(
        "instrument string, ts timestamp, buy double, sell double"
    ),
    "price_board": TableSpec(
        "instrument string, seq bigint, ts timestamp, buy double, sell double, "
        "first_ts timestamp, n_quotes bigint",
        key=("instrument",),
    ),
    "deliveries": TableSpec(
        "alert_id bigint, attempted_at timestamp, status int", weekly="attempted_at"
    ),
    "delivery_watch": TableSpec(
        "alert_id bigint, channel string, queued_at timestamp, confirmed_at timestamp, "
        "overdue boolean",
        key=("alert_id",),
        weekly="queued_at",
    ),
    "feed_sessions": TableSpec(
        "feed_id bigint, started_at timestamp, ended_at timestamp, n_polls bigint, sign int",
        weekly="ended_at",
        cluster=("ended_at", "feed_id"),
    ),
}
# Layout of each CSV log. The scrape log holds multiple series, so it needs an instrument column.
CSV_LOGS = {
    "raw_log": "raw",
    "clean_log": "clean",
    "feed_log": "feed",
    "scrape_log": "feed",
}


class Warehouse:
    """A root directory with one subdirectory per table."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("no location was given to store tables in")
        self.spark = spark
        self.root = root.rstrip("/")

    def ensure_table(self, name: str) -> Table:
        """Return a catalog table, created on first write. Raise `ValueError` for unknown names."""
        if name in CSV_LOGS:
            return CsvLog(self.spark, f"{self.root}/{name}", CSV_LOGS[name])
        if name in TABLES:
            return Table(self.spark, f"{self.root}/{name}", TABLES[name])
        raise ValueError(
            f"unknown table {name!r}; choose from {sorted([*TABLES, *CSV_LOGS])}"
        )
