"""Helpers for running jobs in scratch storage without modifying their inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import materialize, new_scratch_path
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.csv_logs import CsvFolder, get_latest_versions
from quotemill.sources.parquet import table_path

# A fixed run timestamp keeps results deterministic.
FIXED_NOW = datetime(2024, 3, 3, tzinfo=UTC)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str = "", **seed_tables: str
) -> Warehouse:
    """Create an isolated warehouse, seeding each named table from the given input table."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for table, input_table in seed_tables.items():
        warehouse.ensure_table(table).adopt(table_path(data_dir, input_table))
    return warehouse


def stage_csv_logs(files: DataFrame, layout: str) -> CsvFolder:
    """Stage the latest version of each CSV log with the given layout in a scratch directory."""
    spark = files.sparkSession
    latest_files = materialize(get_latest_versions(files, layout))
    staging_dir = new_scratch_path(spark, "logs")
    latest_files.select("file_id", "content").dropna().write.partitionBy(
        "file_id"
    ).text(staging_dir)
    source_metadata = latest_files.select("file_id", "path", "modified_at")
    return CsvFolder(
        spark, staging_dir, layout, pattern="*.txt", originals=source_metadata
    )
