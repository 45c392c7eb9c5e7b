"""Column expressions and join helpers shared by the corpus operators."""

import string
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.bloom import filter_definite_non_matches, filter_possible_matches
from quotemill.session import configure_session, register_pickle_by_value

# `version` is a hash of the text that distinguishes rows with the same id.
DOC_KEY = ["doc_id", "version"]
WORD = r"[^\x20\x09-\x0D]+"
CORPUS_SETTINGS = {
    # Reused results go to shared storage, so shuffle files can be deleted when their query ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held in memory by both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare_for_corpus(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and `CORPUS_SETTINGS`. Every operator calls this."""
    register_pickle_by_value()
    for name, value in CORPUS_SETTINGS.items():
        spark.conf.set(name, value)
    return configure_session(spark)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, the format passed to Python tasks."""
    return text().cast("binary").alias("text")


def doc_key() -> list[Column]:
    """Return the column expressions for `DOC_KEY`."""
    return [doc_id(), F.hash(text()).alias("version")]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*doc_key(), F.struct("*").alias("row"))


def join_on_doc_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `DOC_KEY` using null-safe equality."""
    right_keys = {name: f"other_{name}" for name in DOC_KEY}
    condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join on `DOC_KEY`, using a Bloom filter so most unmatched rows skip the shuffle.

    Both sides are read more than once, which costs far less than shuffling every text.
    """
    candidates = join_on_doc_key(
        filter_possible_matches(rows, findings, *DOC_KEY), findings, "left"
    )
    return candidates.unionByName(
        filter_definite_non_matches(rows, findings, *DOC_KEY), allowMissingColumns=True
    )


def fold_case(value: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def words(value: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def positions(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingles(word_array: Column, width: Column | int) -> Column:
    """Return all space-joined n-grams of `width` words. `word_array` must be cheap to evaluate."""
    return F.transform(
        positions(F.size(word_array) - width + 1),
        lambda pos: F.array_join(F.slice(word_array, pos + 1, width), " "),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
