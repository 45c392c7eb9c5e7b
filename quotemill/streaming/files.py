"""Ingest quotes from JSON feed snapshots in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.folders import Folder
from quotemill.jobs.load import get_new_quotes
from quotemill.operators.cleaning import (
    filter_accepted,
    validate_quotes,
    rejected,
    with_tracked,
)
from quotemill.operators.rows import QUOTE_KEY, first_per_key
from quotemill.session import materialize
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.landed_files import LandedFiles, is_listable
from quotemill.sources.snapshot_files import (
    BROKEN,
    parse_file_records,
    with_filename_metadata,
    watch_snapshot_files,
)
from quotemill.streaming.batches import Stream, for_each_batch

_ARRIVAL_ORDER = ["poll_id", "path"]


def stream_snapshot_files(
    folder: str, instruments: DataFrame, warehouse: Warehouse, max_batch_files: int = 0
) -> Stream:
    """Ingest new quotes from the `<poll>_<stamp>.json` files that arrive under `folder`.

    Quotes take their timestamp from the filename and are deduplicated by instrument and timestamp,
    keeping the lowest poll ID. `snapshot_files` gets an audit row per file, and `rejected_files` a
    row per malformed file or unparseable record. Each micro-batch reads all available files, or
    the oldest `max_batch_files` if set.
    """
    table_names = ("quotes", "rejected_files", "snapshot_files")
    quotes_table, rejects_table, audit_table = map(warehouse.ensure_table, table_names)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        validated_df = materialize(batch_df)
        rejects_table.append(rejected(validated_df), label)
        batch_commits = [
            commit for commit in quotes_table.commits() if commit.label == label
        ]
        batch_commits = batch_commits or [
            quotes_table.append(
                get_new_quotes(
                    _filter_valid_records(validated_df), _ARRIVAL_ORDER, quotes_table
                ),
                label,
            )
        ]
        audit_table.append(
            _compute_file_counts(
                validated_df, quotes_table.read_commits(batch_commits)
            ),
            label,
        )

    listing_writers, files_df = _open_file_stream(folder, warehouse, max_batch_files)
    records_df = _validate_records(parse_file_records(files_df), instruments)
    return [
        *listing_writers,
        for_each_batch(records_df, warehouse, "files", write_batch),
    ]


def _open_file_stream(
    folder: str, warehouse: Warehouse, max_batch_files: int
) -> tuple[Stream, DataFrame]:
    """Return the query that discovers new files on each trigger, and the stream of those files.

    Falls back to Spark's file source for both if tasks cannot list the directory. An existing
    checkpoint keeps its original source, since switching would reprocess every file.
    """
    spark = warehouse.spark
    checkpoint_dir = Folder(spark, f"{warehouse.root}/checkpoints")
    if not checkpoint_dir.exists("file_lists") and (
        checkpoint_dir.exists("files") or not is_listable(spark, folder)
    ):
        return [], watch_snapshot_files(spark, folder, max_batch_files)
    landed_files = LandedFiles(
        spark, folder, ".json", checkpoint_dir.child("file_lists")
    )

    def discover_files(tick_df: DataFrame, label: str) -> None:
        landed_files.note_arrivals(max_batch_files)

    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    files_df = with_filename_metadata(
        landed_files.read_stream(list_by_list=bool(max_batch_files))
    )
    return [
        for_each_batch(ticks_df, warehouse, "file_listing", discover_files)
    ], files_df


def _validate_records(records_df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Validate tracked instruments' records, keeping each file's first row so every file is audited."""
    reject_reason = (
        F.when(F.isnull("ts"), "bad_name")
        .when(F.col("state") == BROKEN, "broken_payload")
        .when(F.col("tracked"), F.col("reject_reason"))
    )
    candidates_df = with_tracked(records_df, instruments).where(
        "tracked OR coalesce(item_no, 0) = 0"
    )
    return validate_quotes(candidates_df, ts=F.col("ts")).withColumn(
        "reject_reason", reject_reason
    )


def _filter_valid_records(validated_df: DataFrame) -> DataFrame:
    return filter_accepted(validated_df.where("tracked"))


def _compute_file_counts(validated_df: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Compute per-file counts, attributing each appended quote to the first file with its key."""
    source_files_df = first_per_key(
        _filter_valid_records(validated_df).select(*QUOTE_KEY, *_ARRIVAL_ORDER),
        QUOTE_KEY,
        _ARRIVAL_ORDER,
    )
    appended_stats_df = (
        appended_df.join(source_files_df, QUOTE_KEY)
        .groupBy("path")
        .agg(F.count("*").alias("n_added"), F.max("sell").alias("max_sell"))
    )
    return (
        validated_df.groupBy("path", "name", "ts", "state")
        .agg(
            F.count_if("tracked").alias("n_candidates"),
            F.count_if(F.col("tracked") & F.isnotnull("reject_reason")).alias(
                "n_rejected"
            ),
        )
        .join(appended_stats_df, "path", "left")
        .fillna({"n_added": 0})
    )
