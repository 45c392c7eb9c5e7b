import pyarrow.parquet as pq
import pytest

from quotemill import cli, schemas
from quotemill.operators.cleaning import clean_quotes
from quotemill.sources.parquet import table_path
from tests.builders import arrow_table, at, table
from tests.comparison import tuples


def run(command: str, *flags: str, **options: object) -> None:
    pairs = [
        (f"--{name.replace('_', '-')}", str(value)) for name, value in options.items()
    ]
    cli.main([command, *flags, *[arg for pair in pairs for arg in pair]])


@pytest.mark.parametrize(
    "job", [*cli.BATCH_JOBS, *cli.STREAM_JOBS], ids=lambda job: job.__name__
)
def test_every_job_has_a_command(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(job.__name__.replace("_", "-"), "--help")
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_archive_location_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        run("archive-csv-files", files="anywhere")
    assert "--archive" in capsys.readouterr().err


def test_streams_include_adopted_rows_and_reject_rewritten_tables(tmp_path, warehouse):
    history = [
        (1, "A", at(), 1.0, 2.0),
        (2, "B", at(), 1.0, 3.0),
        (3, "A", at(), 1.0, 2.0),
    ]
    pq.write_table(
        arrow_table(schemas.QUOTES, history[:2]), tmp_path / "old, kept.parquet"
    )
    quotes_table = warehouse.ensure_table("quotes").adopt(
        str(tmp_path / "old, kept.parquet")
    )
    quotes_table.append(table(schemas.QUOTES, history[2:]))
    options = {
        "quotes": quotes_table.folder.path,
        "warehouse": warehouse.root,
        "max_batch_bytes": 1,
    }
    run("stream-latest-prices", **options)
    price_board = warehouse.ensure_table("price_board").read()
    assert tuples(price_board, "instrument", "n_quotes") == [("A", 2), ("B", 1)]

    run("repair-quotes", warehouse=warehouse.root)
    assert (tuples(quotes_table.read()), quotes_table.last_id("seq")) == (
        history[:2],
        3,
    )
    with pytest.raises(ValueError, match="rewritten"):
        run("stream-latest-prices", **options)


def test_jobs_start_from_adopted_tables(small_data, warehouse):
    table_names = ("alert_outbox", "delivery_log")
    adopt_args = [
        arg
        for name in table_names
        for arg in ("--adopt", name, table_path(small_data, name))
    ]
    run("send-outbox", *adopt_args, warehouse=warehouse.root, webhook="rehearsal")
    run("send-outbox", warehouse=warehouse.root, webhook="rehearsal")
    delivery_log = warehouse.ensure_table("delivery_log")
    _, first_run, second_run = (
        delivery_log.read_commits([commit]) for commit in delivery_log.commits()
    )
    failed = first_run.where("status IS DISTINCT FROM 200")
    assert 0 < failed.count() < first_run.count()
    assert tuples(second_run, "alert_id") == tuples(failed, "alert_id")


def test_clean_log_can_be_bulk_loaded_and_superseded_commits_listed(warehouse, capsys):
    raw_df = table(
        schemas.QUOTE_TEXT, [("A", "1,000.5", "20,000,000", "20240101000000")]
    )
    clean_log = warehouse.ensure_table("clean_log")
    clean_log.append(clean_quotes(raw_df))
    for _ in range(2):
        run(
            "bulk-append",
            files=clean_log.folder.path,
            layout="clean",
            warehouse=warehouse.root,
        )
        run("compact-quotes", warehouse=warehouse.root)
    compacted = warehouse.ensure_table("compacted_quotes").read()
    assert tuples(compacted) == [(1, "A", at(), 1000.5, 2e7, 2, False)]
    run("superseded", "compacted_quotes", warehouse=warehouse.root)
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "commit=000001" in superseded_path


@pytest.mark.slow
def test_end_to_end_from_validated_load_to_closed_days_alerts_and_exports(
    tmp_path, warehouse
):
    raw_rows = [("A", "1", "2", f"2024010{day}000000", at(5)) for day in "14x"]
    table(schemas.RAW_QUOTES, raw_rows).write.parquet(str(tmp_path / "raw"))
    file_rows = [(1, "logs/a.csv", "raw", None, at(), "text")]
    table(schemas.CSV_FILES, file_rows).write.parquet(str(tmp_path / "files"))
    for command in ("publish-guarded", "stream-dedup-bounded"):
        run(command, raw=tmp_path / "raw", warehouse=warehouse.root)
    for command in ("stream-close-days", "stream-silence-alerts"):
        run(command, quotes=f"{warehouse.root}/quotes", warehouse=warehouse.root)
    run("write-curve-clustered", warehouse=warehouse.root, group_rows=1)
    run(
        "retry-parked-alerts",
        "--try-all-new",
        warehouse=warehouse.root,
        webhook="rehearsal",
    )
    run("archive-csv-files", files=tmp_path / "files", archive=warehouse.root)
    run("export-archive-files", archive=warehouse.root, destination=tmp_path / "out")
    expected_counts = {
        "first_seen": 2,
        "closed_days": 1,
        "silence_alerts": 1,
        "curve_quotes": 2,
    }
    assert {
        name: warehouse.ensure_table(name).read().count() for name in expected_counts
    } == expected_counts
    assert (tmp_path / "out/csv/a.csv").read_text() == "text"


def test_query_failure_stops_all_chained_queries(spark, tmp_path, warehouse):
    table(schemas.QUOTES, [(None, "A", at(), 1.0, 2.0)]).write.parquet(
        str(tmp_path / "quotes")
    )
    options = {
        "quotes": tmp_path / "quotes",
        "warehouse": warehouse.root,
        "every": "1 second",
    }
    with pytest.raises(Exception, match="seq is missing"):
        run("stream-close-days", **options)
    assert not spark.streams.active
