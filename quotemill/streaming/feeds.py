"""Streaming jobs that monitor feed activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.times import HOUR_SECONDS
from quotemill.operators.feed_reports import build_poll_sessions, merge_sessions
from quotemill.session import materialize
from quotemill.sinks.warehouse import Warehouse
from quotemill.streaming.batches import for_each_batch

_SESSION_COLUMNS = ["feed_id", "started_at", "ended_at", "n_polls"]


def stream_feed_sessions(
    polls: DataFrame, warehouse: Warehouse, gap_seconds: int = 4 * HOUR_SECONDS
) -> DataStreamWriter:
    """Sessionize each feed's responses less than `gap_seconds` apart into `feed_sessions`.

    An arbitrarily late poll can extend a session or merge two. The table is an append-only
    changelog: each batch adds new sessions with `sign` 1 and retracts superseded ones with -1, so
    it reads only the affected weeks and rewrites nothing. `read_feed_sessions` nets the changes.
    """
    changelog_table = warehouse.ensure_table("feed_sessions")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_sessions_df = materialize(build_poll_sessions(batch_df, gap_seconds))
        lookback_start = F.timestamp_seconds(
            F.unix_seconds(F.min("started_at")) - gap_seconds
        )
        start_date = batch_sessions_df.agg(F.to_date(lookback_start)).first()[0]
        if start_date is None:
            return
        existing_df = _net_session_changes(
            changelog_table.read_weeks_since(start_date)
        ).select(*_SESSION_COLUMNS)
        merged_df = merge_sessions(
            existing_df.unionByName(batch_sessions_df), gap_seconds
        )
        changes_df = merged_df.withColumn("sign", F.lit(1)).union(
            existing_df.withColumn("sign", F.lit(-1))
        )
        changelog_table.append(_net_session_changes(changes_df), label)

    responses_df = polls.select("feed_id", "captured_at", "status")
    return for_each_batch(responses_df, warehouse, "feed_sessions", write_batch)


def read_feed_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current sessions, including open ones."""
    return _net_session_changes(warehouse.ensure_table("feed_sessions").read()).select(
        *_SESSION_COLUMNS
    )


def _net_session_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .where(F.col("sign") != 0)
    )
