"""Send messages and log attempts in labelled commits, so a restart skips logged attempts.

A channel that requires ordered delivery cannot be processed by several tasks at once. Its backlog
is therefore split into fixed-size batches (*waves*) that are sent and logged sequentially. A task
holds at most one batch per channel, a task failure or interruption resends at most one batch per
channel, and batches after a failed delivery stay on disk.
"""

from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import timestamp_literal
from quotemill.operators.alerts import DELIVERED_STATUS
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.operators.series import with_row_number
from quotemill.session import materialize
from quotemill.sinks.delivery import MESSAGE_COLUMNS, Sender, send_messages
from quotemill.sinks.table import Commit, Table

# Separates the step label from the batch number in a commit label.
WAVE_MARKER = "-wave-"


def is_delivered() -> Column:
    """Return whether an attempt delivered its message."""
    return F.col("status").eqNullSafe(DELIVERED_STATUS)


def is_dequeued() -> Column:
    """Return whether an attempt's message was delivered or dead-lettered (`set_aside`)."""
    return is_delivered() | F.col("set_aside").eqNullSafe(True)


@dataclass(frozen=True)
class AlertDispatcher:
    """Sends alerts via `sender` and appends attempts to `log` with the run's time and number."""

    log: Table
    sender: Sender
    clock: datetime
    run_no: int | None = None
    max_refusals: int = 0

    def send_all(self, messages_df: DataFrame, label: str) -> DataFrame:
        """Attempt each message once, unless `label` is already committed. Return the attempts."""
        return self.log.read_commits(
            [self._attempt(messages_df, label, in_order=False)]
        )

    def send_in_order(
        self, messages_df: DataFrame, label: str, batch_size: int
    ) -> DataFrame:
        """Send each channel's messages by ascending `alert_id`, stopping at its first failure.

        An interrupted step resumes after its last logged batch. Returns the attempts from all of
        the step's batches. `messages_df` is evaluated more than once.
        """
        prefix = label + WAVE_MARKER
        batch_commits = [
            commit for commit in self.log.commits() if commit.label.startswith(prefix)
        ]
        pending_df = _filter_unattempted(
            messages_df.select(*MESSAGE_COLUMNS), self.log.read_commits(batch_commits)
        )
        queue_df = materialize(
            with_row_number(pending_df, ["channel"], ["alert_id"], "turn")
        )
        active_queue_df = queue_df
        for offset in count(0, batch_size):
            batch_df = active_queue_df.where(
                F.col("turn").between(offset + 1, offset + batch_size)
            )
            batch_commits.append(
                self._attempt(batch_df, f"{prefix}{len(batch_commits)}", in_order=True)
            )
            active_channels_df = _filter_channels(
                self.log.read_commits(batch_commits[-1:]),
                _count_dequeued() == batch_size,
            )
            if active_channels_df.isEmpty():
                return self.log.read_commits(batch_commits)
            active_queue_df = queue_df.join(active_channels_df, "channel", "left_semi")

    def _attempt(self, messages_df: DataFrame, label: str, in_order: bool) -> Commit:
        last_id = self.log.last_id("attempt_id")
        attempts_df = send_messages(
            messages_df, self.sender, in_order, last_id, self.max_refusals
        )
        audit_cols = {
            "attempted_at": timestamp_literal(self.clock),
            "run_no": F.lit(self.run_no),
        }
        return self.log.append(attempts_df.withColumns(audit_cols), label)


def _count_dequeued() -> Column:
    return F.count_if(is_dequeued())


def _filter_channels(attempts_df: DataFrame, condition: Column) -> DataFrame:
    """Return the channels whose attempts satisfy the aggregate `condition`."""
    return (
        attempts_df.groupBy("channel")
        .agg(condition.alias("met"))
        .where("met")
        .drop("met")
    )


def _filter_unattempted(messages_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Return unattempted messages, excluding channels that have a failed attempt."""
    failed_channels_df = prepare_for_skew_join(
        _filter_channels(attempts_df, _count_dequeued() < F.count("*"))
    )
    return messages_df.join(attempts_df, "alert_id", "left_anti").join(
        failed_channels_df, "channel", "left_anti"
    )
