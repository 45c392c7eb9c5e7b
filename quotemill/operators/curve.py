"""Cluster rows along a Hilbert curve over two columns, preserving locality in both.

A lexicographic sort only enables data skipping on the first column. Any segment of the curve covers
a compact 2D region, so a narrow range filter on either column reads about sqrt(n) of n row groups.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is split into 2 ** RANK_BITS equal-frequency buckets, which are robust to outliers.
RANK_BITS = 12


def with_curve_index(
    df: DataFrame, x: Column, y: Column, output_col: str = "curve"
) -> DataFrame:
    """Add a Hilbert index over the quantile ranks of two numeric columns. Nulls rank lowest."""
    x, y = x.cast("double"), y.cast("double")
    quantiles = _array_literal(
        [n / 2**RANK_BITS for n in range(2**RANK_BITS)], "double"
    )
    x_splits, y_splits = df.agg(
        *[F.percentile_approx(axis, quantiles) for axis in (x, y)]
    ).first()
    ranked = _with_rank(
        _with_rank(df, x, x_splits or [], "_x"), y, y_splits or [], "_y"
    )
    return with_hilbert_index(ranked, "_x", "_y", RANK_BITS, output_col).drop(
        "_x", "_y"
    )


def with_hilbert_index(
    df: DataFrame, x: str, y: str, n_bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert index of two `n_bits`-bit integer coordinates, one quadrant at a time.

    Until the final shift, the column's two lowest bits hold the current square's orientation.
    """
    transitions = _array_literal(
        [
            _hilbert_step(orientation, quadrant)
            for orientation in range(4)
            for quadrant in range(4)
        ],
        "bigint",
    )
    df = df.withColumn(output_col, F.lit(0).cast("bigint"))
    state = F.col(output_col)
    for bit in map(F.lit, reversed(range(n_bits))):
        quadrant = 2 * F.getbit(x, bit) + F.getbit(y, bit)
        df = df.withColumn(
            output_col,
            F.shiftright(state, 2) * 16 + transitions[state % 4 * 4 + quadrant],
        )
    return df.withColumn(output_col, F.shiftright(state, 2))


def _hilbert_step(orientation: int, quadrant: int) -> int:
    """Return 4 times the quadrant's position on the curve, plus its sub-square's orientation.

    The orientation is a bitmask: 2 if the square is rotated 180 degrees, 1 if its axes are swapped.
    """
    flipped, swapped = divmod(orientation, 2)
    x_bit, y_bit = (bit ^ flipped for bit in divmod(quadrant, 2))
    if swapped:
        x_bit, y_bit = y_bit, x_bit
    return 4 * (3 * x_bit ^ y_bit) + (
        orientation if y_bit else orientation ^ (2 * x_bit + 1)
    )


def _with_rank(
    df: DataFrame, value: Column, splits: list[float], output_col: str
) -> DataFrame:
    """Add the index of the last split point at or below each value, using a bitwise binary search.

    A value frequent enough to span several split points is hash-distributed across their ranks.
    With a single rank, its rows would fill many row groups, each also holding a few nearby values.
    """
    split_counts = Counter(splits)
    split_array = _array_literal(splits, "double")
    rank = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(RANK_BITS)):
        candidate_rank = rank.bitwiseOR(1 << bit)
        at_or_above_split = F.get(split_array, candidate_rank) <= value
        df = df.withColumn(
            output_col, F.when(at_or_above_split, candidate_rank).otherwise(rank)
        )
    n_ranks = F.get(
        _array_literal([split_counts[split] for split in splits], "int"), rank
    )
    salted_rank = F.when(
        F.get(split_array, rank) == value, rank - F.pmod(F.hash("*"), n_ranks)
    )
    return df.withColumn(output_col, salted_rank.otherwise(rank))


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array column, passing the values to Spark as a single string literal."""
    return F.split(F.lit(json.dumps(values)[1:-1]), ", ").try_cast(
        f"array<{element_type}>"
    )
