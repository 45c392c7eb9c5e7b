"""Queries that apply each corpus operator to a directory of tables, given `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.decontamination import find_contamination
from quotemill.llm.documents import prepare_for_corpus, text, words
from quotemill.llm.exact_dedup import find_duplicate_groups, index_in_batches
from quotemill.llm.jaccard_join import find_near_duplicate_groups
from quotemill.llm.language_id import identify_languages, train_language_model
from quotemill.llm.lexical_search import build_index, search
from quotemill.llm.license_scan import scan_licenses
from quotemill.llm.license_templates import FAMILY_NAMES, NOTICES
from quotemill.llm.lm_scoring import score_documents
from quotemill.llm.packing import pack_documents
from quotemill.llm.periodic_runs import find_runs
from quotemill.llm.quality_classifier import score_quality, train_quality_network
from quotemill.llm.quality_rules import (
    REPEATED_PASSAGES,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from quotemill.llm.substring_dedup import remove_duplicate_substrings
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.tokenizing import resolve_tokenizer_path
from quotemill.session import spread, new_scratch_path
from quotemill.sources.parquet import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
QUALITY_SCORE_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return prepare_for_corpus(spark).read.parquet(table_path(data_dir, table))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return doc_fold.eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under models trained on 6/7 of the corpus."""
    is_held_out = held_out(7, 2)
    scores = score_documents(read_table(spark, data_dir), learn_from=~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate licence family names in each text and list all matching licences."""
    scanned = scan_licenses(spread(read_table(spark, data_dir)), FAMILY_NAMES + NOTICES)
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["first_word"]).alias("first_word"),
        F.array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return pack_with_checksums(read_table(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its token ids and their CRC-32 checksum."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each text's removed word count and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir)).withColumn(
        "kept", words(text())
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest id."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and byte-level BPE tokens, and flag texts over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a network trained on 4/5 of the labels."""
    docs = read_table(spark, data_dir)
    is_held_out = held_out(5, 0)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    return score_quality(docs, train_quality_network(docs, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's base measures, with flags for failing a base rule or passing all rules."""
    docs = read_table(spark, data_dir)
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rules = [estimate.rule for estimate in plan_cascade(docs, report=report)]
    return apply_cascade(spread(docs), rules, report).select(
        "doc_id",
        *report,
        (TOO_SHORT.rejects(F.col) | REPEATED_PASSAGES.rejects(F.col)).alias(
            "base_failed"
        ),
        F.col("rejected_by").isNull().alias("kept"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's main language with a model trained on 4/5 of the documents."""
    docs = read_table(spark, data_dir)
    is_held_out = held_out(5, 0)
    return identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum containment."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's periodic run count, most repetitive run and collapsed text digest."""
    return summarize_runs(spread(read_table(spark, data_dir)))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each text's run count, the first run with the most periods, and result digests."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        has_more_periods = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_periods, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    top_run = F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    runs_df = find_runs(docs.select("doc_id", "text")).withColumn("top", top_run)
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(F.array_join(words(text()), " "), 256).alias("collapsed_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is retained."""
    groups = find_duplicate_groups(index_in_batches(read_table(spark, data_dir)))
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    index = build_index(
        spread(read_table(spark, data_dir)), new_scratch_path(spark, "index")
    )
    return search(index, read_table(spark, data_dir, "benchmark"))
