"""Upserts into the daily and series metrics marts. Existing days are never deleted."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cleaning import conform_columns
from quotemill.operators.mart import SERIES_METRICS
from quotemill.operators.rows import require_columns
from quotemill.sinks.numbered import upsert_with_surrogate_ids
from quotemill.sinks.table import Table


def upsert_daily_mart(
    metrics_df: DataFrame,
    mart: Table,
    run_time: datetime,
    label: str = "",
    prune_by_day: bool = False,
) -> None:
    """Upsert by instrument and day. Missing optional metric columns are filled with null."""
    conformed_df = conform_columns(
        metrics_df, mart.schema, required=[*mart.spec.key, "avg_sell"]
    )
    upsert_with_surrogate_ids(
        mart, conformed_df, "mart_id", run_time, label, prune_by_day
    )


def upsert_series_metrics(
    metrics_df: DataFrame, mart: Table, run_time: datetime
) -> None:
    """Upsert by series name and day. Missing metric columns are filled with 0."""
    input_cols = require_columns(metrics_df, *mart.spec.key).columns
    filled_df = metrics_df.withColumns(
        {name: F.lit(0.0) for name in SERIES_METRICS if name not in input_cols}
    )
    upsert_with_surrogate_ids(mart, filled_df, "metric_id", run_time)
