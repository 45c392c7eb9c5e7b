"""Atomic writes to a directory of Parquet files.

Spark's append and overwrite modes can fail partway, duplicating rows on retry or losing old data.
Here Spark writes to a hidden staging directory, and a single rename publishes it as a *commit*,
named `commit=<number>.<token>.<mode>.<label>`. A write whose label is already committed is skipped,
which makes replaying a step idempotent.

Commits are never deleted: a later commit supersedes the directories it replaces, and `superseded`
lists those for a retention job. A table supports one writer at a time and requires atomic directory
renames.
"""

import re
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.folders import Folder
from quotemill.functions.times import DAY_SECONDS, HOUR_SECONDS
from quotemill.operators.incremental import upsert
from quotemill.operators.rows import require_columns
from quotemill.session import configure_session, write_parquet
from quotemill.sources.parquet import read_parquet_stream

_COMMIT_NAME = re.compile(
    r"commit=(\d+)\.(\w+)\.(adopt|append|replace|upsert)\.?([\w-]*)"
)
_SOURCE_MARKER = "_source"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `key` is the upsert key. Rows are partitioned by the week of column `weekly`, or by the value of
    column `split`; a key must never move between partitions. Within a partition, files are
    range-clustered by the `cluster` columns, and a row group has at most `group_rows` rows. Input
    rows and adopted data may omit the `optional` columns.
    """

    schema: str
    key: tuple[str, ...] = ()
    weekly: str | None = None
    split: str | None = None
    cluster: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    group_rows: int = 2**31 - 1

    @property
    def partition(self) -> str | None:
        return "week" if self.weekly else self.split


class Commit(NamedTuple):
    """A published write. Its random `token` makes it unique across tables."""

    number: int
    token: str
    mode: str
    label: str

    @property
    def name(self) -> str:
        return f"commit={self.number:06d}.{self.token}.{self.mode}.{self.label}".removesuffix(
            "."
        )


class Table:
    """A directory-backed table. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = configure_session(spark)
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self.folder = Folder(spark, path)

    def create(self) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        is_new = not self.folder.exists()
        if is_new:
            self.folder.write_note("_schema", self.spec.schema)
        return is_new

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self.folder.names()))
        return sorted(Commit(int(match[1]), *match.groups()[1:]) for match in matches)

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {commit.label for commit in self.commits()}

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.read_commits(self.current(self.commits()))

    def read_same_hours(
        self, df: DataFrame, without: Sequence[Commit] = ()
    ) -> DataFrame:
        """Read the current rows for the hours in `df`, or all rows if not partitioned by week.

        Rows appended by the commits in `without` are excluded.
        """
        return self._read_same_periods(df, HOUR_SECONDS, without)

    def read_same_days(self, df: DataFrame) -> DataFrame:
        """Read the current rows for the UTC days in `df`, or all if not partitioned by week."""
        return self._read_same_periods(df, DAY_SECONDS)

    def read_weeks_since(self, day: date) -> DataFrame:
        """Read the current rows of a week-partitioned table from the week of `day` onward."""
        start_partition = f"week={day - timedelta(days=day.weekday())}"
        partitions = {
            name
            for names in self.folder.find("commit=*/week=*").values()
            for name in names
        }
        weeks = [
            name.removeprefix("week=") for name in partitions if name >= start_partition
        ]
        commits = self.current(self.commits())
        return self.read_commits(
            commits, None if commits and commits[0].mode == "adopt" else weeks
        )

    def read_commits(
        self, commits: Sequence[Commit], weeks: list[str] | None = None
    ) -> DataFrame:
        """Read the rows written by `commits`, optionally restricted to `weeks`."""
        dfs = [self._adopted(commit) for commit in commits if commit.mode == "adopt"]
        if weeks is not None:
            week_starts = [F.lit(week).cast("date") for week in weeks] if dfs else []
            dfs = [
                df.where(F.trunc(self.spec.weekly, "week").isin(week_starts))
                for df in dfs
            ]
        data_dirs = self._folders(commits, weeks)
        if data_dirs:
            dfs.append(self._scan([self.folder.child(name) for name in data_dirs]))
        return reduce(lambda acc, df: acc.union(df), dfs) if dfs else self._empty()

    def read_stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream an append-only table with `read_parquet_stream`, adopted rows first."""
        commits = self.commits()
        if any(commit.mode not in ("adopt", "append") for commit in commits):
            raise ValueError(f"{self.folder.path} was rewritten and cannot be streamed")
        paths = [self.folder.path]
        if commits and commits[0].mode == "adopt":
            # A streaming source can be a single file only if its path is a glob pattern.
            source = self._source(commits[0])
            paths.append(f"{source[:-1]}[{source[-1]}]")
        streams = [
            read_parquet_stream(self.spark, p, self.spec.schema, max_batch_bytes)
            for p in paths
        ]
        return reduce(lambda acc, df: acc.union(df), streams)

    def adopt(self, path: str) -> "Table":
        """Initialize a new table from the Parquet data at `path`, read in place without copying."""
        source = Folder(self.spark, path).uri()
        commits = self.commits()
        if not commits:
            required_cols = [
                name for name in self.schema.names if name not in self.spec.optional
            ]
            require_columns(self.spark.read.parquet(source), *required_cols)
            self._publish(
                "adopt",
                "",
                lambda name: self.folder.write_note(self._note(name), source),
            )
        elif commits[0].mode != "adopt" or self._source(commits[0]) != source:
            raise ValueError(f"{self.folder.path} already started with other data")
        return self

    def append(self, df: DataFrame, label: str = "") -> Commit:
        """Append `df` to the table."""
        return self._write_commit("append", label, df)

    def append_missing(self, df: DataFrame) -> Commit:
        """Append the rows not already in the table, respecting duplicate counts (`EXCEPT ALL`)."""
        df = df.select(*self.schema.names)
        return self.append(df.exceptAll(self.read()) if self.commits() else df)

    def replace(self, df: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with `df`, which may be derived from the table's current rows."""
        return self._write_commit("replace", label, df)

    def upsert(self, df: DataFrame, label: str = "") -> Commit:
        """Upsert `df` by key, rewriting only the affected weekly partitions.

        `df` is read several times; materialize it first if it is expensive to compute.
        """
        if not self.spec.key:
            raise ValueError(f"{self.folder.path} has no key to upsert on")
        df = df.select(*self.schema.names)
        commits = self.current(self.commits())
        if not commits:
            return self.replace(df, label)
        if not self.spec.weekly or commits[0].mode == "adopt":
            return self.replace(
                upsert(self.read_commits(commits), df, self.spec.key), label
            )
        weeks = [row.week for row in df.select(self._week()).distinct().collect()]
        merged_df = upsert(self.read_commits(commits, weeks), df, self.spec.key)
        return self._write_commit("upsert", label, merged_df)

    def last_id(self, column: str) -> int:
        """Return the maximum ID, caching it in the latest commit to avoid rescanning commits."""
        commits = self.commits()
        prefix = f"_highest.{column}."
        max_id, commits_to_scan = None, self.current(commits)
        for commit in reversed(commits):
            if markers := [
                n for n in self.folder.names(commit.name) if n.startswith(prefix)
            ]:
                max_id = int(markers[0].removeprefix(prefix))
                commits_to_scan = [
                    c for c in commits_to_scan if c.number > commit.number
                ]
                break
        if commits_to_scan:
            max_id_expr = F.greatest(F.max(column), F.lit(max_id))
            max_id = self.read_commits(commits_to_scan).agg(max_id_expr).first()[0]
            if max_id is not None:
                self.folder.write_note(f"{commits[-1].name}/{prefix}{max_id}", "")
        return max_id or 0

    def superseded(self) -> list[str]:
        """List the files and directories within commits that are no longer read and can expire."""
        commits = self.commits()
        active_dirs = set(self._folders(self.current(commits)))
        return [
            self.folder.child(f"{commit.name}/{name}")
            for commit in commits
            if commit.name not in active_dirs
            for name in self.folder.names(commit.name)
            if f"{commit.name}/{name}" not in active_dirs and not name.startswith("_")
        ]

    def _read_same_periods(
        self, df: DataFrame, period_seconds: int, without: Sequence[Commit] = ()
    ) -> DataFrame:
        """Read the periods in `df` using partition pruning, row group skipping and a row filter.

        Only distinct periods are collected to the driver, so the time range bounds their number.
        """
        commits = [
            commit for commit in self.current(self.commits()) if commit not in without
        ]
        if not commits or not self.spec.weekly:
            return self.read_commits(commits)
        ts_sql = f"timestamp({self.spec.weekly})"
        period_start_sql = (
            f"floor(unix_seconds({ts_sql}) / {period_seconds}) * {period_seconds}"
        )
        periods = df.select(self._week(), F.expr(period_start_sql)).distinct().collect()
        if not periods:
            return self._empty()
        weeks, period_starts = (sorted(set(values)) for values in zip(*periods))
        return self.read_commits(commits, weeks).where(
            f"{ts_sql} >= timestamp_seconds({period_starts[0]}) "
            f"AND {ts_sql} < timestamp_seconds({period_starts[-1] + period_seconds}) "
            f"AND {period_start_sql} IN ({', '.join(map(str, period_starts))})"
        )

    @staticmethod
    def current(commits: list[Commit]) -> list[Commit]:
        """Return the commits from the latest `replace` onward, or all of them if there is none."""
        replace_indices = [
            i for i, commit in enumerate(commits) if commit.mode == "replace"
        ]
        return commits[max(replace_indices, default=0) :]

    def _folders(
        self, commits: Sequence[Commit], weeks: list[str] | None = None
    ) -> list[str]:
        """List the directories to read. An upsert supersedes earlier versions of its partitions."""
        data_commits = [commit for commit in commits if commit.mode != "adopt"]
        if weeks is None and all(commit.mode != "upsert" for commit in data_commits):
            return [commit.name for commit in data_commits]
        week_glob = "*" if weeks is None else f"{{{','.join(weeks)}}}"
        weeks_by_commit = self.folder.find(f"commit=*/week={week_glob}")
        dirs_by_week = {}
        for commit in data_commits:
            for week in weeks_by_commit.get(commit.name, []):
                retained_dirs = (
                    [] if commit.mode == "upsert" else dirs_by_week.get(week, [])
                )
                dirs_by_week[week] = [*retained_dirs, f"{commit.name}/{week}"]
        return [name for names in dirs_by_week.values() for name in names]

    def _week(self) -> Column:
        return F.trunc(self.spec.weekly, "week").cast("string").alias("week")

    @staticmethod
    def _note(commit_name: str) -> str:
        return f"{commit_name}/{_SOURCE_MARKER}"

    def _source(self, commit: Commit) -> str:
        return self.folder.read_note(self._note(commit.name))

    def _adopted(self, commit: Commit) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self._source(commit))
        return df.select(*self.schema.names)

    def _empty(self) -> DataFrame:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.to(self.schema)
        partition_cols = [self.spec.partition] if self.spec.partition else []
        if self.spec.weekly:
            df = df.withColumn("week", self._week())
        if self.spec.cluster:
            df = df.repartitionByRange(*partition_cols, *self.spec.cluster)
        self._write_partitions(df, path, partition_cols)

    def _write_partitions(
        self, df: DataFrame, path: str, partition_cols: list[str]
    ) -> None:
        if self.spec.cluster:
            df = df.sortWithinPartitions(*partition_cols, *self.spec.cluster)
        options = {"parquet.block.row.count.limit": self.spec.group_rows}
        write_parquet(df, path, *partition_cols, **options)

    def _write_commit(self, mode: str, label: str, df: DataFrame) -> Commit:
        missing_cols = set(self.spec.optional).difference(df.columns)
        df = df.select(
            [
                F.lit(None).alias(n) if n in missing_cols else n
                for n in self.schema.names
            ]
        )
        return self._publish(
            mode, label, lambda name: self._write(df, self.folder.child(name))
        )

    def _publish(
        self, mode: str, label: str, write_fn: Callable[[str], None]
    ) -> Commit:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        commits = self.commits()
        for commit in commits:
            if label and commit.label == label:
                return commit
        number = commits[-1].number + 1 if commits else 1
        commit = Commit(number, secrets.token_hex(8), mode, label)
        staging_dir = f"_staging-{commit.token}"
        try:
            write_fn(staging_dir)
        except Exception:
            Folder(self.spark, self.folder.child(staging_dir)).remove()
            raise
        if self.commits() != commits:
            raise OSError(
                f"{self.folder.path} was changed by another writer; run the job again"
            )
        self.folder.rename(staging_dir, commit.name)
        return commit
