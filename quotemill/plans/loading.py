"""Queries for quote cleaning, loading and table maintenance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import quote_date
from quotemill.jobs import cycle, layout, legacy, maintenance, publish
from quotemill.jobs import load as loads
from quotemill.operators import cleaning, quality
from quotemill.operators.incremental import LEGACY_QUOTE_COLUMNS
from quotemill.plans.rehearsal import (
    FIXED_NOW,
    stage_csv_logs,
    create_scratch_warehouse,
)
from quotemill.session import materialize
from quotemill.sinks.database import export_quotes
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.database import embedded_database, read_database_quotes
from quotemill.sources.parquet import load, load_for_parsing
from quotemill.sources.transport import recorded_poll

# Tables required by the load and mart jobs, mapped to (input table, ID column).
_CORE_TABLES = {
    "quotes": ("stored_quotes", "seq"),
    "legacy_quotes": ("legacy_quotes", "legacy_id"),
    "daily_mart": ("stored_mart", "mart_id"),
}


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table setup outcomes for an empty warehouse, then again after loading its tables."""
    warehouse = create_scratch_warehouse(spark)
    table_names = [*_CORE_TABLES, "no_such_table"]
    reports = [_set_up_table(warehouse, name, run_no=1) for name in table_names]
    for name, (source, _) in _CORE_TABLES.items():
        warehouse.ensure_table(name).append(load(spark, data_dir, source))
    reports += [_set_up_table(warehouse, name, run_no=2) for name in table_names]
    columns = ["run_no", "table_name", "outcome", "n_rows", "last_id"]
    return reduce(lambda acc, df: acc.union(df), reports).toDF(*columns)


def _set_up_table(warehouse: Warehouse, name: str, run_no: int) -> DataFrame:
    try:
        outcome = maintenance.ensure_tables(warehouse, name)[name]
    except ValueError:
        return warehouse.spark.range(1).select(
            *map(F.lit, (run_no, name, "refused", None, None))
        )
    table_stats = (
        warehouse.ensure_table(name)
        .read()
        .agg(F.count("*"), F.max(_CORE_TABLES[name][1]))
    )
    return table_stats.select(*map(F.lit, (run_no, name, outcome)), "*")


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log rows into prices, timestamps and calendar fields, or a rejection reason."""
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    return loads.clean_raw_log(raw, create_scratch_warehouse(spark))


def route_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tracked raw log rows to one output per instrument kind and read them back."""
    raw = load(spark, data_dir, "raw_quotes")
    instruments = load(spark, data_dir, "instruments")
    return maintenance.route_raw_log(raw, instruments, create_scratch_warehouse(spark))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per not-null, length or uniqueness constraint violation in the raw log."""
    return cleaning.check_constraints(load(spark, data_dir, "raw_quotes"))


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed snapshots into the quotes table and return the inserted quotes."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, replies="feed_polls", quotes="stored_quotes"
    )
    return loads.run_etl(load(spark, data_dir, "instruments"), warehouse, "replies")


def run_full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing, load, mart update and alert stages and report results per instrument."""
    polls = load(spark, data_dir, "feed_polls")
    instruments = load(spark, data_dir, "instruments")
    warehouse = create_scratch_warehouse(spark, data_dir, quotes="stored_quotes")
    return cycle.run_full_cycle(polls, recorded_poll, instruments, warehouse, FIXED_NOW)


def load_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the raw log and return the inserted quotes, numbered in arrival order."""
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    instruments = load(spark, data_dir, "instruments")
    warehouse = create_scratch_warehouse(spark, data_dir, quotes="stored_quotes")
    return loads.load_raw_log(raw, instruments, warehouse)


def publish_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log with constraints enforced; report each attempt and resulting table size."""
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    return publish.publish_guarded(
        raw, create_scratch_warehouse(spark, data_dir, quotes="stored_quotes")
    )


def reload_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw CSV logs and return the inserted quotes, numbered in log order."""
    logs = stage_csv_logs(load(spark, data_dir, "csv_files"), "raw")
    warehouse = create_scratch_warehouse(spark, data_dir, quotes="stored_quotes")
    return loads.reload_raw_csv(logs, load(spark, data_dir, "instruments"), warehouse)


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the clean CSV logs and return the appended quotes."""
    warehouse = create_scratch_warehouse(spark, data_dir, quotes="stored_quotes")
    return loads.bulk_append(load(spark, data_dir, "csv_files"), warehouse).drop("seq")


def restore_legacy_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing legacy table rows from the feed and scrape logs and return them."""
    warehouse = create_scratch_warehouse(spark, data_dir, legacy_quotes="legacy_quotes")
    files = load_for_parsing(spark, data_dir, "csv_files")
    return legacy.restore_legacy_from_csv(files, warehouse).select(
        *LEGACY_QUOTE_COLUMNS
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a copy of the stored quotes clustered for day and price lookups."""
    return maintenance.write_clustered(
        load(spark, data_dir, "stored_quotes"), create_scratch_warehouse(spark)
    )


def write_curve_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a copy of the stored quotes curve-clustered by hour and price band."""
    quotes = load(spark, data_dir, "stored_quotes")
    return layout.write_curve_clustered(quotes, create_scratch_warehouse(spark))


def update_curve_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curve-clustered copy after loading the raw log and clustering only new quotes."""
    warehouse = create_scratch_warehouse(spark, data_dir, quotes="stored_quotes")
    layout.update_curve_layout(warehouse)
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    loads.load_raw_log(raw, load(spark, data_dir, "instruments"), warehouse)
    return layout.update_curve_layout(warehouse)


def lookup_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the row groups scanned per hour and price band lookup in the curve-clustered copy."""
    return layout.compute_lookup_costs(write_curve_clustered(spark, data_dir))


def compact_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the stored quotes, flagging conflicting prices."""
    return maintenance.compact_quotes(
        load(spark, data_dir, "stored_quotes"), create_scratch_warehouse(spark)
    )


def migrate_legacy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live and legacy quotes into one table with one row per instrument and timestamp."""
    live_quotes = load(spark, data_dir, "stored_quotes")
    legacy_quotes = load(spark, data_dir, "legacy_quotes")
    return maintenance.migrate_legacy_quotes(
        live_quotes, legacy_quotes, create_scratch_warehouse(spark)
    )


def read_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart's input in parallel from an embedded database. Requires a local session."""
    with embedded_database(spark) as database:
        export_quotes(load(spark, data_dir, "stored_quotes"), database)
        return materialize(read_database_quotes(database)).withColumn(
            "quote_date", quote_date()
        )


def reconcile_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw log quotes as stored, mismatched or missing per instrument and day."""
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    instruments = load(spark, data_dir, "instruments")
    return quality.reconcile_raw_log(
        raw, instruments, load(spark, data_dir, "stored_quotes")
    )


def raw_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality outcomes for the rows logged by each hourly run."""
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    instruments = load(spark, data_dir, "instruments")
    return quality.raw_log_quality(raw, instruments)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of out-of-order quotes per instrument."""
    return quality.late_arrivals(load(spark, data_dir, "stored_quotes"))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each instrument's history relative to its own polling interval."""
    return quality.find_quote_gaps(load(spark, data_dir, "stored_quotes"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual quotes that are outliers relative to the day's typical price."""
    return quality.detect_price_spikes(load(spark, data_dir, "stored_quotes"))
