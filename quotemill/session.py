"""Spark session configuration and shared storage for intermediate results."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.folders import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
REQUIRED_SETTINGS = {
    # All timestamps and mart dates are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default timestamp encoding, this one supports min/max data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Close windows and fire timeouts when the watermark advances, without waiting for new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
DEFAULT_SETTINGS = {
    # Shuffled quotes are a few bytes each, so the 1 MB default would idle cores on small runs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # With few partitions, a key with a third of the rows stays below the default skew factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}
# Target bytes per sort task and per-field overhead, used by `estimate_num_partitions`.
TASK_BYTES = 64 << 20
_FIELD_BYTES = 16
_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[Folder]] = ContextVar(
    "scratch folders of the enclosing scope"
)


def build_session(app_name: str = "quotemill") -> SparkSession:
    """Build the session for a CLI run. Master and resource settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the package relies on. All of its readers call this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def register_pickle_by_value() -> None:
    """Pickle this package's Python helpers by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode.

    Local sessions default to a temporary directory that is deleted when the process exits.
    """
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    shared_dir = tempfile.mkdtemp(prefix="quotemill-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    spark.conf.set(SHARED_DIR_SETTING, shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: object
) -> None:
    """Write `df` as Parquet to a new directory."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark an accurate size for
    deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    if (scope := _SCRATCH_SCOPE.get(None)) is not None:
        scope.append(Folder(spark, path))
    write_parquet(df, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed."""
    for df in tables:
        Folder(df.sparkSession, _MATERIALIZED.pop(df)).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything this thread materialized in the block. It cannot be read later."""
    scratch_folders = []
    token = _SCRATCH_SCOPE.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in scratch_folders:
            folder.remove()


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if a scan has too few splits, as compressed text often does."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count at `TASK_BYTES` each, rounded up to a multiple of the core count.

    This scans `df`, because Spark only knows its compressed size, a poor estimate for text.
    """
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    size_exprs = [
        F.sum(F.octet_length(f"`{name.replace('`', '``')}`"))
        for name in var_length_cols
    ]
    n_rows, *column_bytes = df.agg(F.count("*"), *size_exprs).first()
    n_bytes = n_rows * _FIELD_BYTES * len(df.columns) + sum(filter(None, column_bytes))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism * max(1, ceil(n_bytes / (parallelism * TASK_BYTES)))
