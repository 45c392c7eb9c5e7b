"""Exact medians and summary statistics for groups of any size.

Spark's `median` keeps a group's values in one task's memory. Here values are pre-aggregated into
counts before the shuffle, then ranked by a sliced window that can spill to disk and is distributed
across tasks. Counts are also additive across batches, which keeps streaming results exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.series import (
    WHOLE_SERIES,
    RunningAggregate,
    with_running_aggregates,
)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each non-null value per group, as column `n`."""
    non_null = df.where(F.col(value_col).isNotNull())
    return non_null.groupBy(*keys, value_col).agg(F.count("*").alias("n"))


def describe_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `size`, `median`, `mean`, `low`, `high` and `deviation` per group from value counts.

    The median of an even-sized group is the mean of the two middle values. `deviation` is the
    sample standard deviation, or 0 for a single value.
    """
    ranked = with_running_aggregates(
        counts.select(*keys, value_col, "n"),
        keys,
        [value_col],
        _rank=RunningAggregate(F.sum, "n"),
        _size=RunningAggregate(F.sum, "n", WHOLE_SERIES),
        _low=RunningAggregate(F.min, value_col, WHOLE_SERIES),
    )
    x = F.col(value_col).cast("double")
    n = F.col("n")
    size = F.sum("n")
    lower_median = F.min(F.when(2 * F.col("_rank") >= F.col("_size"), x))
    upper_median = F.min(F.when(2 * F.col("_rank") > F.col("_size"), x))
    # Shift by the group minimum to avoid catastrophic cancellation in the sum of squares.
    shifted = x - F.col("_low")
    sum_sq = F.sum(n * shifted * shifted) - F.pow(F.sum(n * shifted), 2) / size
    has_variance = F.min(x) < F.max(x)
    return ranked.groupBy(*keys).agg(
        size.alias("size"),
        (lower_median / 2 + upper_median / 2).alias("median"),
        F.when(has_variance, F.sum(n * x) / size).otherwise(F.min(x)).alias("mean"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
        F.when(has_variance, F.sqrt(F.abs(sum_sq) / (size - 1)))
        .otherwise(0.0)
        .alias("deviation"),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, as column `name`."""
    return median_of_counts(count_values(df, keys, value_col), keys, value_col, name)


def median_of_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute each group's median from value counts, as column `name`. Null values are ignored."""
    non_null = counts.where(F.col(value_col).isNotNull())
    return describe_counts(non_null, keys, value_col).select(
        *keys, F.col("median").alias(name)
    )
