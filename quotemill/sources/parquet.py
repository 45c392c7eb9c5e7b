"""Read Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.rows import require_columns
from quotemill.schemas import ARRIVAL_COLUMNS, INPUT_TABLES
from quotemill.session import configure_session, spread


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load one of the `INPUT_TABLES` from `data_dir`."""
    return read_with_schema_check(
        spark, table_path(data_dir, table), INPUT_TABLES[table]
    )


def load_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table and spread it across tasks, for text that costs far more to parse than read."""
    return spread(load(spark, data_dir, table))


def read_with_schema_check(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet from `path`, raising on missing columns that Spark would fill with nulls."""
    df = configure_session(spark).read.schema(schema).parquet(path)
    require_columns(spark.read.parquet(path), *df.columns)
    return df


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, regardless of file age.

    Each micro-batch reads all available files unless limited by `max_batch_bytes`, which is only
    safe for jobs that do not depend on row order. The stream fails if any of the `ARRIVAL_COLUMNS`
    is missing or null in a row, where Spark would silently read a null.
    """
    reader = configure_session(spark).readStream.schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    df = reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(folder)
    for name in filter(ARRIVAL_COLUMNS.__contains__, df.columns):
        error_message = f"{name} is missing or null in a row from {folder}"
        df = df.where(F.assert_true(F.col(name).isNotNull(), error_message).isNull())
    return df
