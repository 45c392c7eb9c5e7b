import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.jobs.maintenance import ensure_tables, write_clustered
from quotemill.sinks.table import Table, TableSpec
from quotemill.sinks.warehouse import Warehouse
from tests.builders import at, table
from tests.comparison import tuples

SCHEMA = "name string, ts timestamp, value int"


@pytest.fixture
def stored(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), TableSpec(SCHEMA, ("name", "ts"), weekly="ts")
    )


def rows(*values: tuple):
    return table(SCHEMA, [(name, at(day), value) for name, day, value in values])


def test_labelled_append_is_idempotent(stored):
    assert tuples(stored.read()) == []
    first_commit = stored.append(rows(("a", 0, 1)), "load-1")
    assert stored.append(rows(("a", 0, 1)), "load-1") == first_commit
    stored.append(rows())
    stored.append(rows(("a", 0, 1)))
    assert tuples(stored.read(), "value") == [(1,), (1,)]


def test_failed_write_leaves_table_unchanged(stored):
    stored.append(rows(("a", 0, 1)))
    failing_df = rows(("a", 0, 2), ("b", 9, 3)).withColumn(
        "value", F.when(F.col("value") == 2, 2).otherwise(F.raise_error("lost"))
    )
    for write in (stored.append, stored.replace, stored.upsert):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert tuples(stored.read(), "value") == [(1,)]


def test_upsert_rewrites_only_affected_partitions(stored):
    first_commit = stored.upsert(rows(("a", 0, 1), ("a", 7, 2), ("b", 7, 3)))
    second_commit = stored.upsert(rows(("a", 7, None), ("a", 14, 4)))
    stored.upsert(rows())
    assert tuples(stored.read(), "name", "value") == [
        ("a", None),
        ("a", 1),
        ("a", 4),
        ("b", 3),
    ]
    assert tuples(stored.read_commits([second_commit]), "value") == [
        (None,),
        (3,),
        (4,),
    ]
    assert stored.superseded() == [
        stored.folder.child(f"{first_commit.name}/week=2024-01-08")
    ]


def test_replace_accepts_input_derived_from_same_table(stored):
    stored.append(rows(("a", 0, 1), ("a", 0, 1)))
    stored.replace(stored.read().distinct())
    assert tuples(stored.read(), "value") == [(1,)]
    (superseded_path,) = stored.superseded()
    assert not any(superseded_path in path for path in stored.read().inputFiles())


def test_adopted_data_is_read_in_place_and_never_modified(spark, stored, tmp_path):
    source = tmp_path / "history"
    rows(("a", 0, 1), ("b", 30, 2)).write.parquet(str(source))
    original_files = {path: path.read_bytes() for path in source.iterdir()}
    stored.adopt(str(source)).adopt(str(source)).append(rows(("c", 0, 3)))
    assert tuples(stored.read_same_days(rows(("x", 0, 0))), "value") == [(1,), (3,)]
    stored.upsert(rows(("a", 0, 4)))
    assert tuples(stored.read(), "value") == [(2,), (3,), (4,)]
    assert original_files == {path: path.read_bytes() for path in source.iterdir()}
    with pytest.raises(ValueError, match="other data"):
        stored.adopt(str(tmp_path))


def test_reads_by_period_prune_weekly_partitions(stored):
    stored.append(rows(("a", 0, 1), ("a", 0.5, 2), ("a", 1, 3), ("a", 7, 4)))
    lookup_df = rows(("x", 0.01, 0))
    assert tuples(stored.read_same_hours(lookup_df), "value") == [(1,)]
    assert tuples(stored.read_same_days(lookup_df), "value") == [(1,), (2,)]
    assert all(
        "week=2024-01-01" in path
        for path in stored.read_same_days(lookup_df).inputFiles()
    )


def test_last_id_ignores_empty_commits(stored):
    assert stored.last_id("value") == 0
    stored.append(rows(("a", 0, 5)))
    stored.append(rows())
    assert stored.last_id("value") == 5


def test_last_id_keeps_high_water_mark_after_backfill_or_replace(stored):
    for write, value in [(stored.append, 3), (stored.append, 1), (stored.replace, 2)]:
        write(rows(("a", 0, value)))
        assert stored.last_id("value") == 3
    stored.append(rows(("a", 9, 7)))
    stored.append(rows(("a", 0, 4)))
    assert stored.last_id("value") == 7
    assert tuples(stored.read(), "value") == [(2,), (4,), (7,)]


def test_ensure_tables_validates_names_before_creating_missing_tables(warehouse):
    with pytest.raises(ValueError, match="unknown table"):
        ensure_tables(warehouse, "quotes,prices")
    assert not Path(warehouse.root).exists()
    assert ensure_tables(warehouse, "quotes") == {"quotes": "created"}
    assert ensure_tables(warehouse, "quotes,raw_log") == {
        "quotes": "kept",
        "raw_log": "created",
    }
    assert (
        warehouse.ensure_table("quotes").read().dtypes
        == table(schemas.QUOTES, []).dtypes
    )


def test_append_missing_preserves_duplicate_counts(stored):
    for copies in (2, 2, 3):
        stored.append_missing(rows(*[(None, 0, None)] * copies))
    assert stored.read().count() == 3


def test_concurrent_write_conflict_is_detected(stored, spark, monkeypatch):
    other_writer = Table(spark, stored.folder.path, stored.spec)
    original_write = stored._write

    def write_with_concurrent_commit(df, path):
        original_write(df, path)
        other_writer.append(rows(("rival", 0, 1)))

    monkeypatch.setattr(stored, "_write", write_with_concurrent_commit)
    with pytest.raises(OSError, match="another writer"):
        stored.append(rows(("a", 0, 1)))
    assert tuples(stored.read(), "name") == [("rival",)]


def test_warehouse_rejects_unknown_table_and_empty_location(spark, warehouse):
    with pytest.raises(ValueError, match="unknown table"):
        warehouse.ensure_table("../quotes")
    with pytest.raises(ValueError, match="no location"):
        Warehouse(spark, "")


def test_csv_log_preserves_text_verbatim(warehouse):
    # Synthetic field values that CSV writers tend to alter.
    values = [
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        '"',
        "a,b",
        '\\"',
        "#",
        "ก ",
        "GoldType",
        None,
    ]
    records = [(value, str(n), value, value) for n, value in enumerate(values)] + [
        (None,) * 4
    ]
    input_df = table(schemas.QUOTE_TEXT, records)
    log = warehouse.ensure_table("raw_log")
    log.append(input_df.repartition(3))
    log.append(input_df.limit(0))
    assert tuples(log.read()) == tuples(input_df)

    csv_rows = []
    for path in Path(log.folder.path).glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert file.readline() in ("GoldType,Buy,Sell,Timestamp\r\n", "")
            csv_rows += csv.reader(file)
    assert sorted(csv_rows) == sorted(
        [field or "" for field in record] for record in records
    )


def test_clustered_files_are_partitioned_by_day_with_non_overlapping_prices(
    spark, warehouse
):
    quotes_df = spark.range(300_000).selectExpr(
        "id AS seq",
        "'A' AS instrument",
        "timestamp_seconds(id % 2 * 86400 + id % 80000) AS ts",
        "1D AS buy",
        "double(hash(id)) AS sell",
    )
    write_clustered(quotes_df, warehouse)
    assert write_clustered(quotes_df, warehouse).count() == 300_000
    files = list(
        Path(warehouse.root).glob("*/commit=000002*/quote_date=1970-01-01/*.parquet")
    )
    row_groups = [pq.read_metadata(path).row_group(0) for path in files]
    ranges = sorted(
        (g.column(4).statistics.min, g.column(4).statistics.max) for g in row_groups
    )
    assert len(ranges) > 1
    assert all(prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:]))
    assert all(row_group.column(2).statistics.has_min_max for row_group in row_groups)
