"""A Bloom filter in Spark SQL that drops non-matching rows before a join's shuffle.

Each key sets a few bits in one 64-bit cell (Putze et al., 2007), so a lookup is a single probe of a
broadcast table. That table has at most `MAX_CELLS` rows regardless of the number of keys. More keys
only raise the false positive rate; there are no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1 << 21
_BITS_PER_KEY = 4
# Number of hash bits needed to select one of a cell's 64 bits.
_BIT_INDEX_BITS = 6


def filter_possible_matches(df: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Return all rows that match `keys` on the join columns `on`, plus any false positives."""
    return df.join(*_probe(keys, *on), "left_semi")


def filter_definite_non_matches(df: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Return exactly the rows that `filter_possible_matches` drops."""
    return df.join(*_probe(keys, *on), "left_anti")


def _probe(keys: DataFrame, *on: str) -> tuple[DataFrame, Column]:
    """Build the filter's cells and a join condition that all of a row's bits are set in its cell."""
    key_hash = F.xxhash64(*on)
    cell = F.shiftrightunsigned(key_hash, _BITS_PER_KEY * _BIT_INDEX_BITS) % MAX_CELLS
    bits = reduce(
        lambda x, y: x.bitwiseOR(y),
        (_bit_mask(key_hash, n) for n in range(_BITS_PER_KEY)),
    )
    cells = keys.groupBy(cell.alias("bloom_cell")).agg(
        F.bit_or(bits).alias("bloom_bits")
    )
    all_bits_set = (cell == F.col("bloom_cell")) & (
        F.col("bloom_bits").bitwiseAND(bits) == bits
    )
    return F.broadcast(cells), all_bits_set


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_index = F.pmod(
        F.shiftrightunsigned(key_hash, hash_index * _BIT_INDEX_BITS),
        1 << _BIT_INDEX_BITS,
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
