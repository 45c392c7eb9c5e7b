"""Tests for constraints enforced on write. Quotes are synthetic, some deliberately invalid."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.jobs.publish import QUOTE_RULES, publish_guarded
from quotemill.sinks.guarded import (
    ValidatedTable,
    ConstraintViolationError,
    TableConstraints,
)
from quotemill.sinks.table import Table, TableSpec
from tests.builders import at, quotes, table
from tests.comparison import tuples
from tests.stops import run_with_injected_crashes

SOUND = [
    ("", "1", "2", "20240102000000"),
    ("\U0001f600" * 10, "1", "2", "2024-01-02 00:00:00"),
]
INVALID_ROWS = [
    ("ELEVEN CHAR", "x", "2", "20240102000000"),
    (None, "1", "2", "20240230000000"),
]


def build_raw_quotes(*rows: tuple):
    return table(schemas.RAW_QUOTES, [(*row, at()) for row in rows])


def test_one_invalid_row_rejects_entire_load_and_leaves_no_files(warehouse):
    validated_table = ValidatedTable(warehouse.ensure_table("quotes"), QUOTE_RULES)
    validated_table.append(quotes(("A", at(), 1.0, 2.0)))
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    rows = [("A", at(day), 1.0, 2.0) for day in range(99)] + [("A", at(), 1.0, None)]
    with pytest.raises(ConstraintViolationError):
        validated_table.append(quotes(*rows))
    assert validated_table.tally == (100, 1, 0)
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before


def test_constraints_are_checked_in_a_single_pass(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_and_stringify(number):
        rows_read.add(1)
        return str(number)

    base_table = Table(spark, str(tmp_path), TableSpec("code string"))
    validated_table = ValidatedTable(
        base_table, TableConstraints(["code"], {"code": 2})
    )
    with pytest.raises(ConstraintViolationError):
        validated_table.append(
            spark.range(120).select(count_and_stringify("id").alias("code"))
        )
    assert (validated_table.tally, rows_read.value) == ((120, 0, 20), 120)


def test_quarantines_invalid_rows_once_and_publishes_valid_rows_despite_crashes(
    warehouse,
):
    quotes_table = warehouse.ensure_table("quotes")
    quotes_table.append(quotes(("A", at(), None, None)))
    raw_df = build_raw_quotes(
        *SOUND,
        *SOUND[:1],
        *INVALID_ROWS,
        *INVALID_ROWS[:1],
        ("A", "stored", "already", "20240101000000")
    )
    report, n_crashes = run_with_injected_crashes(
        lambda: publish_guarded(raw_df, warehouse)
    )
    assert tuples(report) == [
        (1, "refused", 6, 3, 2, 1, 1),
        (2, "published", 3, 0, 0, 4, 3),
    ]
    assert n_crashes == 3 and tuples(quotes_table.read(), "seq")[0] == (1,)

    rerun_report = tuples(publish_guarded(raw_df, warehouse))
    assert rerun_report == [
        (1, "refused", 3, 3, 2, 4, 3),
        (2, "published", 0, 0, 0, 4, 3),
    ]
    reasons = tuples(warehouse.ensure_table("refused_quotes").read(), "reject_reason")
    assert reasons == [("buy_null,instrument_too_long",)] * 2 + [
        ("instrument_null,ts_null",)
    ]


def test_valid_load_takes_one_attempt_and_strict_mode_does_not_retry(warehouse):
    assert tuples(publish_guarded(build_raw_quotes(*SOUND[:1]), warehouse)) == [
        (1, "published", 1, 0, 0, 1, 1)
    ]
    with pytest.raises(ConstraintViolationError):
        publish_guarded(build_raw_quotes(*SOUND, *INVALID_ROWS), warehouse, strict=True)
    assert warehouse.ensure_table("quotes").read().count() == 1
