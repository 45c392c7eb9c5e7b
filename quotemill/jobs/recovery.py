"""Manual jobs to recover failed deliveries once the cause is fixed, and to report alert states.

Like the runs in `retries`, these jobs require exclusive access to the alert tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.jobs.retries import Run, commits_since
from quotemill.session import materialize, scratch_scope
from quotemill.sinks.courier import AlertDispatcher, is_delivered
from quotemill.sinks.delivery import MESSAGE_COLUMNS, Sender
from quotemill.sinks.warehouse import Warehouse

SENT = "delivered"
DEAD_LETTER = "dead_letter"
PARKED = "parked"


def reopen_channels(warehouse: Warehouse, like: str) -> None:
    """Make the next run probe open circuit breakers whose channel matches the SQL pattern `like`.

    After a long outage, a channel backs off for about as long as the outage lasted, even if its
    token was just renewed. The failure count is preserved, so a failed probe resumes the long
    backoff.
    """
    delivery_log, breakers = map(
        warehouse.ensure_table, ("delivery_log", "channel_breakers")
    )
    # An interrupted run resumes with its original probes, so it does not count as the next run.
    next_run = max(Run.latest(delivery_log), Run.latest(breakers)).number + 1
    next_probe_run = F.least("next_run", F.when(F.col("channel").like(like), next_run))
    breakers.replace(breakers.read().withColumn("next_run", next_probe_run))


def resend_dead_letters(
    warehouse: Warehouse, sender: Sender, clock: datetime, like: str = "%"
) -> DataFrame:
    """Retry each dead letter once for the channels matching the SQL pattern `like`.

    Messages since delivered by any job are removed without resending, so rerunning after an
    interruption causes no duplicate deliveries. Messages that fail again are kept with their new
    status and error. Returns the remaining dead letters.
    """
    delivery_log, dead_letters = map(
        warehouse.ensure_table, ("delivery_log", "dead_letters")
    )
    matches_channel = F.col("channel").like(like)
    matched_df = dead_letters.read().where(matches_channel)
    unmatched_df = dead_letters.read().where(~matches_channel)
    if since_run := matched_df.agg(F.min("refused_run")).first()[0]:
        with scratch_scope():
            delivered_df = delivery_log.read_commits(
                commits_since(delivery_log, since_run)
            ).where(is_delivered())
            pending_df = materialize(
                matched_df.join(delivered_df, "alert_id", "left_anti")
            )
            attempts = AlertDispatcher(delivery_log, sender, clock).send_all(
                pending_df.select(*MESSAGE_COLUMNS), label=""
            )
            failed_df = attempts.where(~is_delivered()).select(
                "alert_id", "status", "error"
            )
            remaining_df = pending_df.drop("status", "error").join(
                failed_df, "alert_id"
            )
            dead_letters.replace(unmatched_df.unionByName(remaining_df))
    return dead_letters.read()


def get_alert_states(warehouse: Warehouse) -> DataFrame:
    """Return the `state`, `n_attempts` and `last_status` of each alert picked up by a run.

    The state is "delivered", "dead_letter" or "parked". `n_attempts` includes attempts made by any
    job from the first run onward.
    """
    delivery_log, parked_alerts = map(
        warehouse.ensure_table, ("delivery_log", "parked_alerts")
    )
    state = F.when(F.bool_or(is_delivered()), SENT).when(
        F.bool_or("set_aside"), DEAD_LETTER
    )
    return (
        delivery_log.read_commits(commits_since(delivery_log, 1))
        .unionByName(parked_alerts.read(), allowMissingColumns=True)
        .groupBy("alert_id", "channel")
        .agg(
            state.otherwise(PARKED).alias("state"),
            F.count("attempt_id").alias("n_attempts"),
            F.max_by("status", "attempt_id").alias("last_status"),
            F.min(F.coalesce("run_no", "parked_run")).alias("first_run"),
        )
        .dropna(subset=["first_run"])
        .drop("first_run")
    )
