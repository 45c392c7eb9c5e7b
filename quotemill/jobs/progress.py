"""Checkpointing for incremental jobs, based on commit labels.

A job processes all new commits of its source table as one batch and labels its writes with the
latest of them. The final write marks the batch as complete. When an interrupted job restarts,
writes that were already committed are skipped.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.session import spread
from quotemill.sinks.table import Commit, Table
from quotemill.sinks.warehouse import Warehouse


def make_commit_label(source: str, commit: Commit) -> str:
    """Build the label for output derived from table `source` up to and including `commit`."""
    return f"{source}-{commit.token}"


def _get_pending_commits(
    source: str, commits: list[Commit], completed_labels: set[str]
) -> list[Commit]:
    last_processed = max(
        (c.number for c in commits if make_commit_label(source, c) in completed_labels),
        default=0,
    )
    return [commit for commit in commits if commit.number > last_processed]


def iter_unprocessed_batches(
    warehouse: Warehouse, source: str, begun_in: Table, done_in: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield `(label, df)` for rows added to `source` since the job's last write to `done_in`.

    This is normally a single batch. If `begun_in`, the first table the job writes to, shows that an
    interrupted run had started a batch, that batch is replayed first with the same commits.
    """
    table = warehouse.ensure_table(source)
    started_labels = begun_in.labels()
    batch = []
    pending = _get_pending_commits(source, table.commits(), done_in.labels())
    for commit in pending:
        batch.append(commit)
        if make_commit_label(source, commit) in started_labels or commit == pending[-1]:
            yield make_commit_label(source, commit), spread(table.read_commits(batch))
            batch = []


class Backlog(NamedTuple):
    """Source changes since a target table was last updated, and the label for its next write.

    `appended` is None if the target must be recomputed from the full source.
    """

    label: str
    appended: DataFrame | None
    commits: list[Commit]


def get_backlog(warehouse: Warehouse, source: str, target: Table) -> Backlog | None:
    """Return the commits of table `source` not yet applied to `target`, or None if up to date.

    An adopted target is assumed to cover the rows in the source's initial "adopt" commit.
    """
    table = warehouse.ensure_table(source)
    source_commits = table.commits()
    target_commits = target.commits()
    completed_labels = {commit.label for commit in target_commits}
    if (
        source_commits
        and target_commits
        and source_commits[0].mode == target_commits[0].mode == "adopt"
    ):
        completed_labels.add(make_commit_label(source, source_commits[0]))
    pending = _get_pending_commits(source, source_commits, completed_labels)
    if not pending:
        return None
    is_incremental = pending != source_commits and all(
        commit.mode == "append" for commit in pending
    )
    appended_df = table.read_commits(pending) if is_incremental else None
    return Backlog(make_commit_label(source, pending[-1]), appended_df, pending)


def iter_backlog_steps(
    warehouse: Warehouse, source: str, target: Table
) -> Iterator[Backlog]:
    """Yield the backlog split at each source rewrite, for jobs that must see every appended row.

    When `appended` is None, the step's `commits` are a full snapshot of the source at that point.
    A target that has never been written starts from the current snapshot.
    """
    if not (backlog := get_backlog(warehouse, source, target)):
        return
    table = warehouse.ensure_table(source)
    source_commits = table.commits()
    has_checkpoint = backlog.commits[0].number > 1
    for is_incremental, group in groupby(
        backlog.commits, lambda commit: has_checkpoint and commit.mode == "append"
    ):
        step_commits = list(group)
        if is_incremental:
            yield Backlog(
                make_commit_label(source, step_commits[-1]),
                table.read_commits(step_commits),
                step_commits,
            )
        else:
            active_commits = table.current(source_commits[: step_commits[-1].number])
            yield Backlog(
                make_commit_label(source, step_commits[-1]), None, active_commits
            )
