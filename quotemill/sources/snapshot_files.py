"""Feed snapshots stored as `<poll>_<stamp>.json` files, one response body per file.

Files are read whole and parsed like any other payload. Spark's JSON source cannot audit each file:
it emits no row for `[]`, and accepts a bare object or an array with trailing text as valid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import snapshot_time
from quotemill.functions.times import format_stamp
from quotemill.session import configure_session
from quotemill.sources.feeds import extract_source_text, with_records
from quotemill.sources.transport import is_success_status

READ, EMPTY, BROKEN = "read", "empty", "broken"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def as_snapshot_files(polls_df: DataFrame) -> DataFrame:
    """Return `poll_id`, file `name` and `content` for each successful, non-empty response."""
    filename = F.concat(
        "poll_id", F.lit("_"), format_stamp("captured_at"), F.lit(".json")
    )
    responses_df = polls_df.where(is_success_status() & (F.col("body") != ""))
    return responses_df.select(
        "poll_id", filename.alias("name"), F.col("body").alias("content")
    )


def watch_snapshot_files(
    spark: SparkSession, folder: str, max_batch_files: int = 0
) -> DataFrame:
    """Stream the JSON files under `folder` as `path`, `name`, `poll_id`, `ts` and `body`.

    Files must appear atomically, e.g. by rename. Spark skips hidden and zero-byte files.
    It tracks every file on the driver; for large file counts, see `landed_files`.
    """
    # Cap listing parallelism, or Spark would launch one task per file in the batch.
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    configure_session(spark).conf.set(
        _LISTING_PARALLELISM_SETTING,
        spark.conf.get(_LISTING_PARALLELISM_SETTING, default_parallelism),
    )
    reader = spark.readStream.schema("body string").option("maxFileAge", "36500d")
    if max_batch_files:
        reader = reader.option("maxFilesPerTrigger", max_batch_files)
    files_df = reader.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return with_filename_metadata(
        files_df.select(F.col("_metadata.file_path").alias("path"), "body")
    )


def with_filename_metadata(files_df: DataFrame) -> DataFrame:
    """Return each file's `path` (a URI) and `body`, with the parsed `name`, `poll_id` and `ts`.

    `poll_id` is null unless the name starts with a number, and `ts` unless it ends in a timestamp.
    """
    filename = F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return files_df.select(
        "path",
        filename.alias("name"),
        F.regexp_extract(filename, r"\A(-?[0-9]+)_", 1)
        .try_cast("bigint")
        .alias("poll_id"),
        snapshot_time(filename).alias("ts"),
        "body",
    )


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Explode files into raw text records, each with `item_no` and its file's columns and `state`.

    A file is marked broken unless it has a timestamp and contains a single array of objects.
    Broken files and empty arrays each produce one row with null record fields.
    """
    records = F.when(F.isnotnull("ts"), F.col("records"))
    state = (
        F.when(records.isNull(), BROKEN)
        .when(F.size(records) == 0, EMPTY)
        .otherwise(READ)
    )
    field_mapping = {"instrument": "GoldType", "buy": "Buy", "sell": "Sell"}
    return (
        with_records(files_df, mark_numbers=True)
        .withColumns({"state": state, "stamp": format_stamp("ts")})
        .select("*", F.posexplode_outer(records).alias("item_no", "record"))
        .withColumns(
            {
                name: extract_source_text(F.col("record")[key])
                for name, key in field_mapping.items()
            }
        )
        .drop("body", "records", "record")
    )
