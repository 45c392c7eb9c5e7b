"""Write rows as individually named files and read them back, on the executors.

Spark's writers generate their own file names, and its readers skip empty files and names that
start with a dot or an underscore. Tasks therefore use Arrow file systems, which support
mounted directories, HDFS and the common object stores.
"""

import hashlib
import posixpath
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.folders import Folder
from quotemill.session import register_pickle_by_value

MAX_NAME_BYTES = 255
# Small-file I/O on remote storage is latency-bound, so each task processes several files at once.
MAX_CONCURRENT_FILES = 8
# Threads pay off once I/O wait per file exceeds this, after an allowance for latency spikes.
_SLOW_FILE_SECONDS = 0.0005
_LATENCY_SPIKE_SECONDS = 0.05
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BYTES = 1 << 20


def is_writable(path: Column) -> Column:
    """Check that each segment of a relative path is a valid file name, preventing path traversal."""

    def is_valid_segment(segment: Column) -> Column:
        within_limit = F.octet_length(segment) <= MAX_NAME_BYTES
        return within_limit & ~segment.isin("", ".", "..") & ~segment.contains("\0")

    return F.forall(F.split(path, "/"), is_valid_segment)


def write_files(files_df: DataFrame, destination: str) -> None:
    """Write each row's `content` to its `path` under `destination`, skipping invalid paths.

    Paths must be unique. Existing files at those paths are overwritten; others are untouched.
    Each file is written to a hidden temporary path and then renamed, so readers never see a partial
    file. A rerun reuses the temporary paths, which cleans up leftovers from an interrupted run.
    """
    uri = _resolve_folder_uri(files_df, destination)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = resolve_filesystem(uri)
        write_file = partial(
            _write_atomically, system, TaskContext.get().attemptNumber()
        )
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for folder in set(map(posixpath.dirname, paths)):
                system.create_dir(folder)
            yield pa.record_batch(
                {"path": map_files(write_file, paths, batch["content"])}
            )

    valid_df = files_df.where(is_writable(F.col("path"))).select(
        "path", F.col("content").cast("binary")
    )
    valid_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def with_checksums(files_df: DataFrame, folder: str) -> DataFrame:
    """Add `n_bytes` and `sha256` for the file at each `path`. Both are null for invalid paths."""
    uri = _resolve_folder_uri(files_df, folder)

    @F.arrow_udf("n_bytes bigint, sha256 string")
    def compute_file_stats(paths: pa.Array) -> pa.Array:
        system, root = resolve_filesystem(uri)
        stats = map_files(
            partial(_compute_size_and_checksum, system, root), paths.to_pylist()
        )
        return pa.array(
            stats, pa.struct({"n_bytes": pa.int64(), "sha256": pa.string()})
        )

    path = F.when(is_writable(F.col("path")), F.col("path"))
    n_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    stats_df = files_df.repartition(n_partitions, "path").withColumn(
        "_file", compute_file_stats(path)
    )
    return stats_df.select(*files_df.columns, "_file.*")


def map_files(func: Callable, *iterables: Iterable) -> list:
    """Apply a file operation like `map`, switching to a thread pool if I/O latency is high."""
    args_iter, results = zip(*iterables), []
    wait_baseline = time.monotonic() - time.thread_time()
    for args in args_iter:
        results.append(func(*args))
        wait_seconds = time.monotonic() - time.thread_time() - wait_baseline
        if wait_seconds > _LATENCY_SPIKE_SECONDS + _SLOW_FILE_SECONDS * len(results):
            with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
                results.extend(pool.map(lambda call_args: func(*call_args), args_iter))
    return results


def _resolve_folder_uri(df: DataFrame, folder: str) -> str:
    if not folder:
        raise ValueError("no folder was given for the files")
    register_pickle_by_value()
    return Folder(df.sparkSession, folder).uri()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI (not percent-encoded)."""
    scheme, _, location = uri.partition(":")
    location = quote(
        location if location.startswith("//") else f"//{location}", safe="/:@"
    )
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")


def _write_atomically(
    system: FileSystem, attempt: int, path: str, content: pa.BinaryScalar
) -> str:
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{hashlib.sha256(name.encode()).hexdigest()}.{attempt}.part"
    with system.open_output_stream(temp_path, compression=None) as file:
        file.write(content.as_buffer())
    system.move(temp_path, path)
    return path


def _compute_size_and_checksum(
    system: FileSystem, root: str, path: str | None
) -> tuple[int, str] | None:
    if path is None:
        return None
    digest, n_bytes = hashlib.sha256(), 0
    with system.open_input_stream(f"{root}/{path}", compression=None) as file:
        while chunk := file.read(_READ_BYTES):
            digest.update(chunk)
            n_bytes += len(chunk)
    return n_bytes, digest.hexdigest()
