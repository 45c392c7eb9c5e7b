"""Tests that payload volume per task stays bounded as input grows. All payloads are synthetic."""

import pytest
from pyspark.sql import functions as F

from quotemill import session
from quotemill.jobs import collect
from quotemill.sources.transport import recorded_poll
from tests.comparison import tuples


@pytest.fixture
def payloads(spark, monkeypatch):
    """Generate 200 payloads per core and limit each task to about half that many."""
    monkeypatch.setattr(session, "TASK_BYTES", 100_000)
    ids = spark.range(200 * spark.sparkContext.defaultParallelism)
    return ids.selectExpr("id", "'[{}]' || space(1000) AS text")


def max_rows_per_file(table) -> int:
    files = table.read().select(F.input_file_name().alias("file"))
    return max(n for _, n in files.groupBy("file").count().collect())


def test_snapshots_are_landed_and_archived_in_bounded_partitions(payloads, warehouse):
    polls = payloads.selectExpr(
        "id AS poll_id",
        "greatest(id, 9) AS feed_id",
        "'http://feed' || id || '.example/' AS url",
        "timestamp_seconds(0) AS captured_at",
        "200 AS status",
        "text AS body",
    )
    archived = collect.fetch_and_land_feeds(polls, recorded_poll, warehouse, warehouse)
    assert tuples(archived, "poll_id") == tuples(payloads.where("id >= 9"), "id")
    for name in ("landing", "feed_archive"):
        assert max_rows_per_file(warehouse.ensure_table(name)) < 130


def test_logs_are_archived_in_bounded_partitions_and_fully_exported(
    payloads, warehouse, tmp_path
):
    files = payloads.selectExpr(
        "id AS file_id",
        "'logs/' || greatest(id, 9) AS path",
        "timestamp_seconds(if(id = 3, 1, 0)) AS modified_at",
        "if(id = 3, 'newest', text) AS content",
    )
    collect.archive_csv_files(files, warehouse)
    manifest = collect.export_archive_files(warehouse, str(tmp_path / "out"))
    assert manifest.count() == payloads.count() - 9
    assert (tmp_path / "out/csv/9").read_text() == "newest"
    assert max_rows_per_file(warehouse.ensure_table("csv_archive")) < 130
