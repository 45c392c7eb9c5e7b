"""Atomically load the raw log into the quotes table, enforcing the table's constraints."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cleaning import (
    MAX_TEXT_LENGTHS,
    filter_accepted,
    validate_quotes,
    rejected,
)
from quotemill.operators.incremental import loaded_keys, filter_new_quotes
from quotemill.operators.rows import QUOTE_KEY, prepare_for_skew_join
from quotemill.session import materialize, scratch_scope
from quotemill.sinks.guarded import (
    ValidatedTable,
    ConstraintViolationError,
    TableConstraints,
)
from quotemill.sinks.numbered import with_surrogate_ids
from quotemill.sinks.warehouse import Warehouse

QUOTE_RULES = TableConstraints(
    [*QUOTE_KEY, "buy", "sell"], {"instrument": MAX_TEXT_LENGTHS["instrument"]}
)

_log = logging.getLogger(__name__)


def publish_guarded(
    raw: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Append all new raw quotes. On a constraint violation, quarantine invalid rows and retry.

    Unparseable values become null. Invalid rows are written to `refused_quotes` with the names of
    the constraints they violate. With `strict`, the job then fails instead of retrying. Each
    attempt is recorded in `load_attempts`. Returns this run's attempts, with the table's row count
    and distinct key count after each.
    """
    quotes = ValidatedTable(warehouse.ensure_table("quotes"), QUOTE_RULES)
    attempts = warehouse.ensure_table("load_attempts")
    reports = []

    def record_attempt(outcome: str) -> None:
        values = (len(reports) + 1, outcome, *quotes.tally)
        _log.info("attempt %d was %s: %d quotes, %d with a null, %d too long", *values)
        attempt_df = (
            warehouse.spark.range(1)
            .select(*map(F.lit, values))
            .toDF(*attempts.schema.names)
        )
        attempts.append(attempt_df)
        reports.append(_with_row_counts(attempt_df.to(attempts.schema), quotes.read()))

    with scratch_scope():
        # A unique row ID lets the sort distribute duplicate rows across tasks.
        parsed_df = materialize(
            validate_quotes(raw).withColumn("place", F.monotonically_increasing_id())
        )
        existing_keys = loaded_keys(
            quotes.read_same_hours(parsed_df.dropna(subset=QUOTE_KEY))
        )
        new_quotes = filter_new_quotes(parsed_df, prepare_for_skew_join(existing_keys))
        batch_df = with_surrogate_ids(
            new_quotes, quotes, "seq", ["logged_at", "ts", "instrument", "place"]
        )
        try:
            quotes.append(batch_df)
        except ConstraintViolationError:
            record_attempt("refused")
            validated_df = batch_df.withColumn("reject_reason", QUOTE_RULES.broken())
            warehouse.ensure_table("refused_quotes").append_missing(
                rejected(validated_df)
            )
            if strict:
                raise
            quotes.append(filter_accepted(validated_df))
        record_attempt("published")
    return reduce(DataFrame.union, reports)


def _with_row_counts(attempt_df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add row and distinct key counts, evaluated lazily when the report is read."""
    counts_by_key = quotes.groupBy(*QUOTE_KEY).count()
    totals = F.struct(
        F.zeroifnull(F.sum("count")).alias("n_stored"), F.count("*").alias("n_keys")
    )
    report_df = attempt_df.withColumn("size", counts_by_key.agg(totals).scalar())
    return report_df.select(*attempt_df.columns, "size.*")
