"""Discover and read files in a landing directory on the executors.

Spark's file source lists, tracks and plans every file on the driver, which does not scale to
millions of small files. Instead, tasks list the directory, an anti-join finds the new paths, and
those are published as Parquet *manifests*. Spark streams the manifests, and tasks read the files.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.folders import Folder
from quotemill.operators.incremental import assign_ids
from quotemill.session import materialize, register_pickle_by_value, write_parquet
from quotemill.sinks.files import map_files, resolve_filesystem
from quotemill.sources.parquet import read_parquet_stream

_ARRIVAL_SCHEMA = "path string"
_ENTRY_SCHEMA = "path string, is_folder boolean, modified_ns bigint"
_ENTRIES_PER_BATCH = 8192
_FILES_PER_BATCH = 256
_TASKS_PER_CORE = 2
# Characters that Spark percent-encodes when converting a file path to a URI.
_ESCAPE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}\udc80-\udcff]')


def is_listable(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can list `folder`. False for globs and Hadoop-only filesystems."""
    uri = Folder(spark, folder).uri()
    try:
        system, root = resolve_filesystem(uri)
        return (
            uri.endswith(root) and system.get_file_info(root).type == FileType.Directory
        )
    except (OSError, pa.ArrowException):
        return False


class LandedFiles:
    """Track non-hidden files under `folder` ending in `suffix`, via manifests in `manifest_dir`."""

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str, manifest_dir: str
    ):
        register_pickle_by_value()
        self._spark = spark
        self._uri = Folder(spark, folder).uri()
        self._suffix = suffix
        self._lists = Folder(spark, manifest_dir)
        self._n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        if not self._lists.exists():
            self._lists.write_note("_opened", "")

    def note_arrivals(self, max_batch_files: int = 0) -> None:
        """Publish new paths as one manifest, or oldest first in manifests of `max_batch_files`."""
        known_df = self._spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            self._lists.path, recursiveFileLookup=True
        )
        listing_df = self._listing(with_times=bool(max_batch_files))
        new_df = materialize(
            listing_df.join(known_df.hint("merge"), "path", "left_anti")
        )
        if new_df.isEmpty():
            return
        if not max_batch_files:
            self._publish(new_df)
            return
        numbered_df = assign_ids(new_df, "turn", ["modified_ns", "path"], 0)
        for offset in range(0, numbered_df.count(), max_batch_files):
            in_batch = F.col("turn").between(offset + 1, offset + max_batch_files)
            self._publish(numbered_df.where(in_batch).repartition(1))

    def read_stream(self, list_by_list: bool = False) -> DataFrame:
        """Stream the `path` and `body` of each file in the manifests, skipping empty files."""
        uri = self._uri

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_file = partial(_read_file, *_open(uri))
            for batch in batches:
                for paths in batched(batch["path"].to_pylist(), _FILES_PER_BATCH):
                    bodies = pa.array(map_files(read_file, paths), pa.binary())
                    yield pa.record_batch({"path": paths, "body": bodies})

        # A micro-batch always includes at least one file, so a 1-byte limit reads one manifest.
        manifests_df = read_parquet_stream(
            self._spark, self._lists.path, _ARRIVAL_SCHEMA, 1 if list_by_list else None
        )
        partitioned_df = manifests_df.repartition(self._n_tasks, "path")
        files_df = partitioned_df.mapInArrow(read_partition, "path string, body binary")
        return files_df.where(F.length("body") > 0).withColumn(
            "body", F.col("body").cast("string")
        )

    def _listing(self, with_times: bool) -> DataFrame:
        """List files breadth-first, distributing each level's directories across tasks."""
        uri = self._uri
        suffix = self._suffix
        schema = StructType.fromDDL(_ENTRY_SCHEMA)

        def list_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            system, prefix = _open(uri)
            entries = (
                (f"{folder}/{_percent_encode(name)}", is_folder, modified_ns)
                for batch in batches
                for folder in batch["path"].to_pylist()
                for name, is_folder, modified_ns in _list_entries(
                    system, _decode_path(folder, prefix), with_times
                )
                if _is_visible(name) and (is_folder or name.endswith(suffix))
            )
            for rows in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), schema=to_arrow_schema(schema))

        folders_df = self._spark.range(0, 1, 1, 1).select(F.lit(_percent_encode(uri)))
        level_dfs = []
        while not level_dfs or not folders_df.isEmpty():
            partitioned_df = (
                folders_df.repartition(self._n_tasks, "path")
                if level_dfs
                else folders_df.toDF("path")
            )
            level_dfs.append(
                materialize(partitioned_df.mapInArrow(list_partition, schema))
            )
            folders_df = level_dfs[-1].where("is_folder").select("path")
        return reduce(DataFrame.union, level_dfs).where("NOT is_folder")

    def _publish(self, files_df: DataFrame) -> None:
        manifest_name = uuid.uuid4().hex
        write_parquet(files_df.select("path"), self._lists.child(f"_{manifest_name}"))
        self._lists.rename(f"_{manifest_name}", manifest_name)


def _open(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem for `uri` and the URI prefix that precedes its paths."""
    system, root = resolve_filesystem(uri)
    return system, uri.removesuffix(root)


def _percent_encode(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: quote(match[0], errors="surrogateescape"), text
    )


def _decode_path(path: str, prefix: str) -> str:
    return unquote(path, errors="surrogateescape").removeprefix(prefix)


def _is_visible(name: str) -> bool:
    """Apply Spark's hidden-file filter, which writers rely on to hide in-progress files."""
    is_private = name.startswith("_") and "=" not in name
    return not (is_private or name.startswith(".") or name.endswith("._COPYING_"))


def _list_entries(system: FileSystem, folder: str, with_times: bool) -> Iterator[tuple]:
    """Yield `(name, is_folder, modified_ns)` for each entry in `folder`."""
    if not isinstance(system, LocalFileSystem):
        for info in system.get_file_info(FileSelector(folder, allow_not_found=True)):
            yield info.base_name, info.type == FileType.Directory, info.mtime_ns
        return
    # Unlike Arrow's listing, scandir does not buffer the whole directory or stat every file.
    try:
        listing = os.scandir(folder)
    except FileNotFoundError:
        return
    with listing:
        for entry in listing:
            try:
                yield entry.name, entry.is_dir(), (
                    entry.stat().st_mtime_ns if with_times else None
                )
            except FileNotFoundError:
                continue


def _read_file(system: FileSystem, prefix: str, path: str) -> bytes:
    if isinstance(system, LocalFileSystem):
        file = open(_decode_path(path, prefix), "rb", buffering=0)
    else:
        file = system.open_input_file(_decode_path(path, prefix))
    with file:
        return file.read()
