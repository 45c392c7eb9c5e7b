"""Shared DataFrame helpers for deduplication, ranking, joins and column validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ["instrument"]
TIME_ORDER = ["ts", "seq"]
QUOTE_KEY = ["instrument", "ts"]
DAY_KEY = ["instrument", "quote_date"]
# Bloom filter size in 64-bit words. Caps the `bloom_prefilter` broadcast for any number of keys.
SCREEN_WORDS = 2**19


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, F.min, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, F.max, F.max_by)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg: Callable,
    agg_by: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Without a struct to compare, Spark can use hash aggregation instead of sorting.
        deduped = df.groupBy(*keys).agg(
            *[agg_by(name, order_by[0]).alias(name) for name in value_cols]
        )
    else:
        row = F.struct(
            *order_by, *[name for name in value_cols if name not in order_by]
        )
        deduped = df.groupBy(*keys).agg(agg(row).alias("_row")).select(*keys, "_row.*")
    return deduped.select(*df.columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, ranked in `place`. Spark applies the limit per task first."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Use this to reduce a large table before an exact join. Each key in `keys_df` sets three bits in
    one word of a Bloom filter. The keys must have the same types on both sides.
    """
    return df.join(*_build_bloom_filter(keys_df, keys), "left_semi")


def last_per_mostly_unique_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `last_per_key`, but sort and shuffle only the possible duplicates.

    Intended for wide rows. `df` is scanned more than once.
    """
    bloom_filter = _build_bloom_filter(
        df.groupBy(*keys).count().where("count > 1"), keys
    )
    deduped = last_per_key(df.join(*bloom_filter, "left_semi"), keys, order_by)
    return df.join(*bloom_filter, "left_anti").union(deduped)


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter words and the join condition that tests membership."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(SCREEN_WORDS))
    mask = F.lit(0)
    for shift in (32, 40, 48):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    filter_words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return F.broadcast(filter_words), might_contain


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines an expression into every filter that uses it, but a generator
    blocks this.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a table aggregated by its join key before joining it to skewed data.

    Adaptive query execution splits a skewed partition only if both sides of the join are freshly
    shuffled, so the aggregation's partitioning must not be reused.
    """
    return aggregated.hint("rebalance")


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Fail fast with a `ValueError` if a required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df
