"""Parse, convert and compare prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept text such as "nan", "12d" and "0x1p3".
_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, or return null if it is invalid.

    A sign, an exponent and surrounding whitespace are allowed.
    """
    number = text.try_cast("double")
    return F.when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL), number)


def parse_price(text: Column) -> Column:
    """Parse a price with optional thousands separators, e.g. `28,460.50`; null if invalid."""
    return parse_decimal(F.replace(text, F.lit(",")))


def truncate_price(price: Column) -> Column:
    """Truncate a price toward zero to an integer; null on 32-bit overflow."""
    return price.try_cast("int")


def round_price(price: Column) -> Column:
    """Round a price to an integer, with ties away from zero; null on 32-bit overflow."""
    return F.round(price).try_cast("int")


def default_missing_price(record: Column, key: str) -> Column:
    """Look up a price string in a map, defaulting to "0" if `key` is absent. Nulls stay null."""
    return F.when(F.map_contains_key(record, key), record[key]).otherwise("0")


def pct_change(current: Column, base: Column) -> Column:
    """Return the percent change from `base`, or null if `base` is null or 0."""
    return F.try_divide(100 * (current - base), base)


def safe_pct_change(current: Column, base: Column) -> Column:
    """Return the percent change from `base`, or 0 if the change is undefined."""
    return F.coalesce(pct_change(current, base), F.lit(0.0))


def price_delta(side: str) -> Column:
    """Return column `side` minus column `prev_<side>`."""
    return F.col(side) - F.col(f"prev_{side}")


def direction_symbol(delta: Column, up: str = "up", down: str = "down") -> Column:
    """Return `up` for a positive delta and `down` otherwise, including for an unchanged price."""
    return F.when(delta > 0, up).otherwise(down)


def price_changed() -> Column:
    """Return whether `buy` or `sell` differs from its `prev_` column; false if any is null."""
    buy_changed = F.col("buy") != F.col("prev_buy")
    sell_changed = F.col("sell") != F.col("prev_sell")
    return (
        buy_changed.isNotNull()
        & sell_changed.isNotNull()
        & (buy_changed | sell_changed)
    )


def both_prices_known() -> Column:
    """Return whether both `buy` and `sell` are non-null."""
    return F.col("buy").isNotNull() & F.col("sell").isNotNull()


def is_tradable_quote() -> Column:
    """Return whether `buy` is positive and does not exceed `sell`."""
    return (F.col("buy") > 0) & (F.col("buy") <= F.col("sell"))
