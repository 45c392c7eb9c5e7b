"""Archive raw payloads and files, keyed by name.

Each is stored as a row in a Parquet table to avoid the small-files problem at scale.
New versions are appended and supersede older ones, so each run writes only new data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.names import snapshot_name
from quotemill.operators.rows import (
    last_per_key,
    last_per_mostly_unique_key,
    bloom_prefilter,
)
from quotemill.session import materialize, scratch_scope, estimate_num_partitions
from quotemill.sinks.table import Commit, Table
from quotemill.sources.feeds import drop_empty_snapshots

# Columns that order the versions of a name in each archive, most significant first.
VERSION_COLUMNS = {
    "feed_archive": ["poll_id"],
    "csv_archive": ["modified_at", "file_id"],
}


def filter_newer_than_stored(
    df: DataFrame, table: Table, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key has no equal or later version in `table`."""
    grouped = table.read_same_hours(df).groupBy(
        *[F.col(key).alias(f"_{key}") for key in keys]
    )
    stored_df = grouped.agg(F.max(F.struct(*version_cols)).alias("_version"))
    key_conditions = [F.col(key) == F.col(f"_{key}") for key in keys]
    return df.join(
        stored_df,
        [*key_conditions, F.struct(*version_cols) <= F.col("_version")],
        "left_anti",
    )


def filter_unlanded_polls(polls_df: DataFrame, landing_table: Table) -> DataFrame:
    """Return polls whose snapshot has no equal or higher `poll_id` in the landing table."""
    return filter_newer_than_stored(
        polls_df, landing_table, ["feed_id", "captured_at"], ["poll_id"]
    )


def land_snapshots(responses_df: DataFrame, landing_table: Table) -> Commit:
    """Append usable raw responses to the landing table, keeping the highest `poll_id` per name."""
    snapshots_df = drop_empty_snapshots(responses_df).drop("records")
    named_df = snapshots_df.withColumn("name", snapshot_name("feed_id", "captured_at"))
    with scratch_scope():
        # Materialize first: response sizes are only known after fetching.
        named_df = materialize(named_df)
        latest_df = last_per_mostly_unique_key(named_df, ["name"], ["poll_id"])
        return landing_table.append(
            latest_df.repartition(estimate_num_partitions(named_df), "name")
        )


def archive_dataset(
    files_df: DataFrame, archive: Table, version_cols: Sequence[str]
) -> Commit:
    """Append the latest version of each name, unless an equal or later one is already archived."""
    files_df = files_df.select(*archive.schema.names)
    keys = archive.spec.key
    if archive.commits():
        files_df = filter_newer_than_stored(files_df, archive, keys, version_cols)
    # Compare only key and version columns to avoid shuffling the contents of outdated files.
    versioned_key = [*keys, *version_cols]
    candidates_df = bloom_prefilter(
        files_df,
        last_per_key(files_df.select(versioned_key), keys, version_cols),
        versioned_key,
    )
    return archive.append(
        last_per_key(
            candidates_df.repartition(estimate_num_partitions(candidates_df), *keys),
            keys,
            version_cols,
        )
    )


def read_archive(archive: Table, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest version of each archived name."""
    return last_per_mostly_unique_key(archive.read(), archive.spec.key, version_cols)
