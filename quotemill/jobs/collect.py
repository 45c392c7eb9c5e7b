"""Ingest feed responses and CSV logs, archive them unmodified, and export them as files."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.names import base_name
from quotemill.functions.times import timestamp_literal
from quotemill.jobs.progress import iter_unprocessed_batches
from quotemill.operators.rows import last_per_key
from quotemill.session import estimate_num_partitions
from quotemill.sinks.archive import (
    VERSION_COLUMNS,
    archive_dataset,
    land_snapshots,
    filter_unlanded_polls,
    read_archive,
)
from quotemill.sinks.files import with_checksums, write_files
from quotemill.sinks.numbered import with_surrogate_ids
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.feeds import read_snapshot_files
from quotemill.sources.transport import Transport, fetch_feeds

# Maps each export file type to its archive table and content column.
_EXPORTS = {"json": ("feed_archive", "body"), "csv": ("csv_archive", "content")}


def land_feeds(polls: DataFrame, transport: Transport, warehouse: Warehouse) -> None:
    """Fetch the polls missing from the landing table and append the usable responses."""
    landing = warehouse.ensure_table("landing")
    land_snapshots(
        fetch_feeds(filter_unlanded_polls(polls, landing), transport), landing
    )


def land_snapshot_files(folder: str, feed_id: int, warehouse: Warehouse) -> DataFrame:
    """Load a feed's new `...<stamp>.json` files into the landing table and return the new rows."""
    landing = warehouse.ensure_table("landing")
    files = read_snapshot_files(warehouse.spark, folder, feed_id)
    return landing.read_commits(
        [land_snapshots(filter_unlanded_polls(files, landing), landing)]
    )


def archive_feeds(warehouse: Warehouse, archive: Warehouse) -> DataFrame:
    """Archive new payloads, record each feed's latest capture time, and return the archive."""
    archive_table = archive.ensure_table("feed_archive")
    latest_table = archive.ensure_table("newest_snapshots")
    for label, batch_df in iter_unprocessed_batches(
        warehouse, "landing", begun_in=archive_table, done_in=latest_table
    ):
        archive_table.append(
            batch_df.repartition(estimate_num_partitions(batch_df), "name"), label
        )
        capture_times = latest_table.read().unionByName(
            batch_df.select("feed_id", "captured_at")
        )
        latest_table.replace(
            last_per_key(capture_times, ["feed_id"], ["captured_at"]), label
        )
    latest_df = latest_table.read().withColumnRenamed("captured_at", "newest_at")
    is_latest = (F.col("captured_at") == F.col("newest_at")).alias("is_latest")
    return (
        read_archive(archive_table, VERSION_COLUMNS["feed_archive"])
        .join(latest_df, "feed_id")
        .select(
            "name", "feed_id", "captured_at", "poll_id", "body", "n_records", is_latest
        )
    )


def fetch_and_land_feeds(
    polls: DataFrame, transport: Transport, warehouse: Warehouse, archive: Warehouse
) -> DataFrame:
    """Fetch every feed, land each usable payload under its capture timestamp, and archive it."""
    land_feeds(polls, transport, warehouse)
    return archive_feeds(warehouse, archive)


def poll_feeds(
    feeds: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    archive: Warehouse,
    clock: datetime,
) -> DataFrame:
    """Fetch, land and archive a list of feeds once, with `clock` as their capture time."""
    landing = warehouse.ensure_table("landing")
    pending_df = feeds.withColumn("captured_at", timestamp_literal(clock))
    pending_df = pending_df.join(
        landing.read_same_hours(pending_df), ["feed_id", "captured_at"], "left_anti"
    )
    polls = with_surrogate_ids(pending_df, landing, "poll_id", ["feed_id", "url"])
    return fetch_and_land_feeds(polls, transport, warehouse, archive)


def archive_csv_files(files: DataFrame, archive: Warehouse) -> DataFrame:
    """Archive the latest content for each file name. Missing files keep their archived version."""
    table = archive.ensure_table("csv_archive")
    version_columns = VERSION_COLUMNS["csv_archive"]
    existing_files = files.where(F.col("content").isNotNull()).withColumn(
        "name", base_name("path")
    )
    archive_dataset(existing_files, table, version_columns)
    n_bytes = F.octet_length("content").cast("bigint").alias("n_bytes")
    return read_archive(table, version_columns).select(
        "name", "file_id", "content", n_bytes
    )


def export_archive_files(archive: Warehouse, destination: str) -> DataFrame:
    """Export every archived snapshot and log to a plain file `<kind>/<name>`, byte for byte.

    Files with the same name are overwritten; others are untouched. The manifest is written to
    `exported_files` and returned, with `n_bytes` and `sha256` computed by reading each file back.
    Both are null for invalid file names.
    """
    archive_dfs = [
        read_archive(
            archive.ensure_table(table_name), VERSION_COLUMNS[table_name]
        ).select(F.lit(kind), "name", content_column)
        for kind, (table_name, content_column) in _EXPORTS.items()
    ]
    entries = reduce(DataFrame.union, archive_dfs).toDF("kind", "name", "content")
    entries = entries.withColumn("path", F.concat_ws("/", "kind", "name"))
    write_files(entries, destination)
    manifest_table = archive.ensure_table("exported_files")
    manifest_table.replace(with_checksums(entries.drop("content"), destination))
    return manifest_table.read()
