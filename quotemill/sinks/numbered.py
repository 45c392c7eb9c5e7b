"""Write helpers for tables with sequential surrogate IDs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import timestamp_literal
from quotemill.operators.incremental import assign_ids, find_changed_rows
from quotemill.sinks.table import Table


def with_surrogate_ids(
    df: DataFrame, table: Table, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign the table's next surrogate IDs in `order_by` order and materialize the result."""
    return assign_ids(df, id_column, order_by, table.last_id(id_column))


def upsert_with_surrogate_ids(
    table: Table,
    updates_df: DataFrame,
    id_column: str,
    run_time: datetime,
    label: str = "",
    prune_by_day: bool = False,
) -> None:
    """Upsert rows, giving new keys a surrogate ID and a `created_at` of `run_time`.

    Existing keys keep their ID and `created_at`. Unchanged rows are skipped, so a replay rewrites
    nothing. With `prune_by_day`, only the days in `updates_df` are read from the table, and
    `updates_df` is evaluated twice.
    """
    keys = table.spec.key
    existing_df = table.read_same_days(updates_df) if prune_by_day else table.read()
    changes_df = find_changed_rows(
        updates_df, existing_df, keys, [id_column, "created_at"]
    )
    new_keys_first = [id_column, *keys]
    with_ids_df = assign_ids(
        changes_df, "_next_id", new_keys_first, table.last_id(id_column)
    )
    generated_cols = {
        id_column: F.coalesce(id_column, "_next_id"),
        "created_at": F.coalesce("created_at", timestamp_literal(run_time)),
    }
    table.upsert(with_ids_df.withColumns(generated_cols), label)
