"""Tests for snapshot and log file I/O. Names and contents are synthetic, some deliberately invalid."""

import hashlib
import os
from pathlib import Path

import pytest

from quotemill import cli, schemas
from quotemill.jobs import collect
from quotemill.sinks.files import write_files
from quotemill.sources.transport import recorded_poll
from tests.builders import at, instruments, payload, polls, quotes, table
from tests.comparison import tuples


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, folder.rglob("*"))
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def test_file_backlog_is_ingested_in_bounded_batches(tmp_path, warehouse):
    for n in range(3):
        (path := tmp_path / f"{n}_20240101000000.json").write_text(
            payload(("A", "1", 9 - n))
        )
        os.utime(path, (1e9 + n, 1e9 + n))
    instruments("A").write.parquet(instruments_path := str(tmp_path / "instruments"))
    options = [
        "--folder",
        str(tmp_path),
        "--instruments",
        instruments_path,
        "--warehouse",
        warehouse.root,
    ]
    cli.main(["stream-snapshot-files", *options, "--max-batch-files", "2"])
    assert len(warehouse.ensure_table("snapshot_files").commits()) == 2
    assert tuples(warehouse.ensure_table("quotes").read(), "sell") == [(9.0,)]


def test_archive_export_preserves_file_names_and_bytes(tmp_path, warehouse):
    logs = {
        "ทอง 1%.csv": "﻿a,b\r\n",
        "_hidden": "",
        "A:b.csv.gz": "plain\n",
        "é" * 127: "x",
    }
    invalid_names = ["", ".", "..", "nul\0", "é" * 128]
    input_files = [*logs.items(), *((name, "lost") for name in invalid_names)]
    rows = [
        (n, f"logs/{name}", "raw", None, at(), text)
        for n, (name, text) in enumerate(input_files)
    ]
    collect.archive_csv_files(table(schemas.CSV_FILES, rows), warehouse)
    responses = polls(
        (7, at(), 200, "[{}]"), (7, at(), 200, "[ {} ]\r\n"), (7, at(1), 200, "[]")
    )
    collect.fetch_and_land_feeds(responses, recorded_poll, warehouse, warehouse)

    (destination := tmp_path / "out #1 100%" / "csv").mkdir(parents=True)
    (destination / "_hidden").write_text("an older and longer version")
    (destination / "other").write_text("not ours")
    expected_files = {f"csv/{name}": text.encode() for name, text in logs.items()}
    expected_files["json/7/20240101000000.json"] = b"[ {} ]\r\n"
    for _ in range(2):
        manifest = collect.export_archive_files(warehouse, str(destination.parent))
        assert read_folder_contents(destination.parent) == expected_files | {
            "csv/other": b"not ours"
        }
    expected_manifest = {
        path: (len(data), hashlib.sha256(data).hexdigest())
        for path, data in expected_files.items()
    }
    expected_manifest |= {f"csv/{name}": (None, None) for name in invalid_names}
    assert {
        f"{row[0]}/{row[1]}": row[2:] for row in tuples(manifest)
    } == expected_manifest
    with pytest.raises(ValueError, match="no folder"):
        collect.export_archive_files(warehouse, "")


def test_rerun_after_failed_write_leaves_no_temp_files(tmp_path):
    files = table(
        "path string, content string", [("a", "whole"), ("../escaped", "never")]
    )
    (conflicting_dir := tmp_path / "out" / "a").mkdir(parents=True)
    with pytest.raises(Exception, match="IsADirectoryError"):
        write_files(files, str(tmp_path / "out"))
    conflicting_dir.rmdir()
    write_files(files, str(tmp_path / "out"))
    assert read_folder_contents(tmp_path) == {"out/a": b"whole"}
