"""Render message text from templates."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each `{name}` placeholder with its field. Values are never parsed as templates."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"unknown template field {name!r}; choose from {sorted(fields)}"
            )
        parts.append(fields[name])
    return F.concat(*parts)


def format_plain_decimal(col_name: str) -> Column:
    """Format a double column as the shortest decimal string that round-trips, e.g. `31250.0`.

    A cast is enough for ordinary magnitudes. For very large or small values it uses scientific
    notation and sometimes adds a redundant digit, so those are formatted by trying increasing
    precisions and inserting the decimal point explicitly.
    """
    candidates = [
        f"format_string('%.{precision}e', {col_name})" for precision in (14, 15)
    ]
    when_clauses = " ".join(
        f"WHEN double({expr}) = {col_name} THEN {expr}" for expr in candidates
    )
    scientific = f"CASE {when_clauses} ELSE format_string('%.16e', {col_name}) END"
    digits = "regexp_replace(text, '[-.]|0*e.*', '')"
    point_pos = "(int(substring_index(text, 'e', -1)) + 1)"
    return F.expr(f"""
        CASE WHEN {col_name} <> 0 AND (abs({col_name}) < 1e-3 OR abs({col_name}) >= 1e7)
        THEN transform(array({scientific}), text -> if({col_name} < 0, '-', '') || CASE
            WHEN {point_pos} <= 0 THEN '0.' || repeat('0', -{point_pos}) || {digits}
            WHEN {point_pos} >= length({digits}) THEN rpad({digits}, {point_pos}, '0') || '.0'
            ELSE left({digits}, {point_pos}) || '.' || substr({digits}, {point_pos} + 1)
        END)[0]
        ELSE string({col_name}) END
        """)
