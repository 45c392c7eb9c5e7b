"""Compare incoming rows with stored rows to make incremental loads idempotent."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.rows import QUOTE_KEY, SERIES_KEY
from quotemill.operators.series import with_bounded_window
from quotemill.session import materialize

LEGACY_QUOTE_COLUMNS = ["instrument", "ts", "sell_price", "buy_price"]


def loaded_keys(target: DataFrame, keys: Sequence[str] = tuple(QUOTE_KEY)) -> DataFrame:
    """Return a table's distinct keys. Partial aggregation removes duplicates before the shuffle."""
    return target.select(*keys).distinct()


def filter_new_quotes(quotes: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the quotes whose instrument and timestamp are not in the distinct `existing_keys`."""
    return quotes.join(existing_keys, QUOTE_KEY, "left_anti")


def insert_if_absent(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str] = tuple(LEGACY_QUOTE_COLUMNS),
) -> DataFrame:
    """Return the rows to insert: distinct `source` rows with no `target` match on all `columns`."""
    deduplicated = source.select(*columns).distinct()
    return deduplicated.join(loaded_keys(target, columns), list(columns), "left_anti")


def assign_ids(
    df: DataFrame, id_col: str, order_cols: Sequence[str], last_id: int
) -> DataFrame:
    """Materialize rows and assign consecutive IDs from `last_id + 1`, ordered by `order_cols`.

    Each range partition numbers its own rows as it is written, so task retries cannot change an ID.
    Global offsets are then derived from the row counts, at most one per shuffle partition.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        id_col: F.monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order_cols).withColumns(position_cols))
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min(id_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = last_id + 1 - min_id
        last_id += n_rows
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return numbered.withColumn(id_col, F.col(id_col) + offset).drop("_range")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target` by `keys`. Null values also overwrite existing values."""
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def find_changed_rows(
    updates: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    preserved_cols: Sequence[str],
) -> DataFrame:
    """Return the new or changed rows in `updates`, with `preserved_cols` taken from `target`."""
    value_cols = [
        name for name in target.columns if name not in (*keys, *preserved_cols)
    ]
    existing = target.select(
        *keys, *preserved_cols, F.struct(*value_cols).alias("_before")
    )
    return (
        updates.select(*keys, *value_cols)
        .join(existing, list(keys), "left")
        .where(~F.struct(*value_cols).eqNullSafe(F.col("_before")))
        .drop("_before")
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, adding `n_copies` and a `conflict` flag if a timestamp's prices differ."""
    deduplicated = quotes.groupBy(*QUOTE_KEY, "buy", "sell").agg(
        F.min("seq").alias("seq"), F.count("*").alias("n_copies")
    )

    def flag_conflicts(window: WindowSpec) -> dict[str, Column]:
        matches_prev, matches_next = (
            F.col("ts").eqNullSafe(func("ts").over(window)) for func in (F.lag, F.lead)
        )
        return {"conflict": matches_prev | matches_next}

    flagged = with_bounded_window(
        deduplicated,
        SERIES_KEY,
        ["ts", "buy", "sell"],
        flag_conflicts,
        before=1,
        after=1,
    )
    return flagged.select("seq", *QUOTE_KEY, "buy", "sell", "n_copies", "conflict")


def combine_histories(live: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return the first live quote per instrument and timestamp, or else the first legacy quote.

    The legacy table stored 0 for prices missing from the feed; these are converted to null.
    """
    is_live = F.count("seq") > 0
    prices = [
        F.when(is_live, F.min_by(side, "seq"))
        .otherwise(F.nullifzero(F.min_by(f"{side}_price", "legacy_id")).cast("double"))
        .alias(side)
        for side in ("buy", "sell")
    ]
    return (
        live.unionByName(legacy, allowMissingColumns=True)
        .groupBy(*QUOTE_KEY)
        .agg(
            *prices,
            F.when(is_live, "live").otherwise("legacy").alias("origin"),
            F.count("seq").alias("n_live"),
            F.count("legacy_id").alias("n_legacy"),
        )
    )
