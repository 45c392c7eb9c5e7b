"""Process the outbox in numbered runs, with a circuit breaker for each channel.

A failed send trips its channel's breaker. The channel's messages are then *parked*, and it backs
off for a number of runs that doubles with each consecutive failure. When the backoff expires, its
oldest message is sent as a probe, and the backlog is sent only if the probe succeeds.

The cost of an unavailable channel is therefore independent of its backlog size. A message is parked
once and never rewritten, the probe is stored in the breaker row, and parked messages are read only
in a run in which their channel has recovered.

A message that the service rejects because of its content would fail every probe. It can be moved to
the dead-letter table instead, so that it does not block its channel; `recovery` replays those.

Every commit is labelled with its run, and breaker state is written last. The next call can
therefore resume an interrupted run from its logged attempts.
"""

import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.alerts import summarize_notifications
from quotemill.operators.rows import first_per_key
from quotemill.session import materialize, scratch_scope
from quotemill.sinks.courier import (
    WAVE_MARKER,
    AlertDispatcher,
    is_delivered,
    is_dequeued,
)
from quotemill.sinks.delivery import MESSAGE_COLUMNS, Sender, read_newly_queued
from quotemill.sinks.table import Commit, Table
from quotemill.sinks.warehouse import Warehouse

_RUN_LABEL_PATTERN = re.compile(rf"run-(\d+)-(\d+)(?:-backlog)?(?:{WAVE_MARKER}\d+)?")
_TABLES = ("alert_outbox", "delivery_log", "parked_alerts", "channel_breakers")


class Run(NamedTuple):
    """A 1-based run number and the number of outbox commits that the run covers."""

    number: int
    n_queued: int

    @property
    def label(self) -> str:
        return f"run-{self.number}-{self.n_queued}"

    @classmethod
    def of(cls, commit: Commit) -> "Run | None":
        """Parse the run from a commit label, or return None if another job wrote the commit."""
        match = _RUN_LABEL_PATTERN.fullmatch(commit.label)
        return match and cls(*map(int, match.groups()))

    @classmethod
    def latest(cls, table: Table) -> "Run":
        """Return the latest run that wrote to a table, or run 0 if there is none."""
        return next(filter(None, map(cls.of, reversed(table.commits()))), cls(0, 0))


def retry_parked_alerts(
    warehouse: Warehouse,
    sender: Sender,
    clock: datetime,
    max_rest_runs: int = 2**20,
    try_all_new: bool = False,
    wave_size: int = 10_000,
    max_refusals: int = 0,
) -> int:
    """Send each due channel's pending messages, oldest first, parking the rest on first failure.

    After its nth consecutive failure, a channel backs off for 2 ** (n - 1) runs, capped at
    `max_rest_runs`. With `try_all_new`, every new message gets one attempt regardless of breaker
    state, and only retries wait for the breaker. In-order sends are logged in batches of
    `wave_size` messages per channel. Returns the run number.

    Up to `max_refusals` consecutive messages rejected for their content go to `dead_letters`. One
    more in the same batch trips the breaker, so a channel that rejects everything keeps its backlog.
    """
    if max_rest_runs < 1:
        raise ValueError("a failing channel rests for at least one run")
    if wave_size < 1:
        raise ValueError("a wave holds at least one message")
    if not 0 <= max_refusals < wave_size:
        raise ValueError("max_refusals must be from 0 to below wave_size")
    outbox, log, parked, breakers = map(warehouse.ensure_table, _TABLES)
    dead_letters = warehouse.ensure_table("dead_letters")
    last_completed = Run.latest(breakers)
    last_started = Run.latest(log)
    run = (
        last_started
        if last_started.number > last_completed.number
        else Run(last_completed.number + 1, len(outbox.commits()))
    )
    dispatcher = AlertDispatcher(log, sender, clock, run.number, max_refusals)
    open_breakers = breakers.read()
    has_new = run.n_queued > last_completed.n_queued
    due_breakers = open_breakers.where(F.col("next_run") <= run.number)
    # The first run must commit to the log even if it has nothing to send.
    if last_completed.number and not has_new and due_breakers.isEmpty():
        breakers.replace(open_breakers, run.label)
        return run.number

    with scratch_scope():
        other_attempts = _get_other_job_attempts(log, run)
        new_messages = summarize_notifications(
            read_newly_queued(outbox, last_completed.n_queued, run.n_queued),
            other_attempts,
        )
        plan = materialize(
            _plan_deliveries(new_messages, open_breakers, due_breakers, other_attempts)
        )

        ready = plan.where(~F.col("settled") & (~F.col("is_held") | try_all_new))
        if has_new and not try_all_new:
            plan = _mark_settled(
                plan, dispatcher.send_in_order(ready, run.label, wave_size)
            )
        else:
            plan = _mark_settled(plan, dispatcher.send_all(ready, run.label))
        if has_new:
            to_park = plan.where("NOT is_probe AND NOT settled")
            parked.append(
                to_park.withColumn("parked_run", F.lit(run.number)), run.label
            )

        undelivered = plan.where("NOT settled AND NOT is_held").select(*MESSAGE_COLUMNS)
        is_settled_probe = F.col("is_probe") & F.col("settled")
        aggregates = F.min(F.when(is_settled_probe, F.col("since_run"))), F.count_if(
            "set_aside"
        )
        since_run, n_rejected = plan.agg(*aggregates).first()
        if n_rejected:
            dead_letters.append(_get_dead_letters(plan, run), run.label)
        if since_run:
            label = f"{run.label}-backlog"
            backlog = materialize(
                _get_channel_backlog(
                    plan.where(is_settled_probe), since_run, parked, log
                )
            )
            backlog_results = _mark_settled(
                backlog, dispatcher.send_in_order(backlog, label, wave_size)
            )
            undelivered = undelivered.union(
                backlog_results.where("NOT settled").select(*MESSAGE_COLUMNS)
            )
            if not _get_dead_letters(backlog_results, run).isEmpty():
                dead_letters.append(_get_dead_letters(backlog_results, run), label)

        in_backoff = open_breakers.where(F.col("next_run") > run.number)
        newly_tripped = _trip_breakers(
            undelivered, due_breakers, run.number, max_rest_runs
        )
        breakers.replace(in_backoff.unionByName(newly_tripped), run.label)
    return run.number


def retry_report(warehouse: Warehouse) -> DataFrame:
    """Report the attempt count and the delivery or next retry run of this job's notifications.

    Dead letters have a null `next_run`.
    """
    _, log, parked, breakers = map(warehouse.ensure_table, _TABLES)
    attempts = log.read_commits([commit for commit in log.commits() if Run.of(commit)])
    schedule = breakers.read().select("channel", "next_run")
    return (
        attempts.unionByName(parked.read(), allowMissingColumns=True)
        .groupBy("alert_id", "channel")
        .agg(
            F.count("run_no").alias("n_attempts"),
            F.min(F.when(is_delivered(), F.col("run_no"))).alias("delivered_run"),
            F.bool_or(is_dequeued()).alias("settled"),
        )
        .join(schedule, "channel", "left")
        .withColumn("next_run", F.when(~F.col("settled"), F.col("next_run")))
        .select("alert_id", "channel", "n_attempts", "delivered_run", "next_run")
    )


def _plan_deliveries(
    new_messages: DataFrame,
    open_breakers: DataFrame,
    due_breakers: DataFrame,
    other_attempts: DataFrame,
) -> DataFrame:
    """Return undelivered new messages (held if their breaker is open) and due channels' probes."""
    held_channels = open_breakers.select("channel", F.lit(True).alias("is_held"))
    settled = other_attempts.where(is_delivered()).select(
        "alert_id", F.lit(True).alias("settled")
    )
    probes = due_breakers.join(settled.distinct(), "alert_id", "left").withColumn(
        "is_probe", F.lit(True)
    )
    return (
        new_messages.where(~F.col("delivered"))
        .join(held_channels, "channel", "left")
        .unionByName(probes, allowMissingColumns=True)
        .select(*MESSAGE_COLUMNS, "since_run", "is_held", "is_probe", "settled")
        .fillna(False)
    )


def _mark_settled(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join attempt outcomes and also mark delivered or dead-lettered messages as `settled`."""
    outcomes = attempts.select("alert_id", "status", "error", "set_aside")
    results = messages.join(outcomes, "alert_id", "left")
    return materialize(results.withColumn("settled", F.col("settled") | is_dequeued()))


def _get_dead_letters(results: DataFrame, run: Run) -> DataFrame:
    return results.where("set_aside").withColumn("refused_run", F.lit(run.number))


def _get_other_job_attempts(log: Table, run: Run) -> DataFrame:
    """Read attempts logged by other jobs. Only the first run reconciles those that predate it."""
    commits = log.commits() if run.number == 1 else commits_since(log, 1)
    return log.read_commits([commit for commit in commits if not Run.of(commit)])


def commits_since(table: Table, run_no: int) -> list[Commit]:
    """Return all jobs' commits, starting at the first one written by run `run_no` or later."""
    commits = table.commits()
    matching_indices = (
        i for i, run in enumerate(map(Run.of, commits)) if run and run.number >= run_no
    )
    return commits[next(matching_indices, len(commits)) :]


def _get_channel_backlog(
    channels: DataFrame, since_run: int, parked: Table, log: Table
) -> DataFrame:
    """Return the channels' pending messages, reading only runs since the earliest breaker trip."""
    parked_messages = (
        parked.read_commits(commits_since(parked, since_run))
        .join(channels.select("channel", "since_run"), "channel")
        .where(F.col("parked_run") >= F.col("since_run"))
    )
    settled = log.read_commits(commits_since(log, since_run)).where(is_dequeued())
    return parked_messages.join(settled, "alert_id", "left_anti").withColumn(
        "settled", F.lit(False)
    )


def _trip_breakers(
    undelivered: DataFrame, due_breakers: DataFrame, run_no: int, max_rest_runs: int
) -> DataFrame:
    """Build a breaker row per `undelivered` channel. Only failed probes increment `n_failures`."""
    previous_state = due_breakers.select(
        "channel", "since_run", "n_failures", F.col("alert_id").alias("probe_id")
    )
    n_failures = F.when(
        F.col("alert_id") <= F.col("probe_id"), F.col("n_failures") + 1
    ).otherwise(1)
    backoff_runs = F.least(F.pow(2, n_failures - 1), F.lit(max_rest_runs)).cast("int")
    return (
        first_per_key(undelivered, ["channel"], ["alert_id"])
        .join(previous_state, "channel", "left")
        .select(
            *MESSAGE_COLUMNS,
            F.coalesce("since_run", F.lit(run_no)).alias("since_run"),
            n_failures.alias("n_failures"),
            (run_no + backoff_runs).alias("next_run"),
        )
    )
