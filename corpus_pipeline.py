"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
Every stage handles empty DataFrames, nulls in any column and duplicate rows, and processes text of
any length without truncation. Extra columns pass through unchanged, regardless of name, until the
last stage drops them.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.decontamination import decontaminate
from quotemill.llm.jaccard_join import remove_near_duplicates
from quotemill.llm.language_id import filter_by_language_score, train_language_model
from quotemill.llm.queries import held_out, pack_with_checksums, read_table
from quotemill.llm.substring_dedup import with_deduplicated_text
from quotemill.session import build_session, delete_materialized, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no dominant language known to the model.

    The model is trained on the input's `lang` labels. If all labels are null, the result is empty.
    Documents split evenly between two languages are kept, as are all duplicates of a retained row.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.where(~held_out(5, 0)))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Identical rows count as duplicates. Rows whose text is null or has no words are always kept.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a smaller id.

    Documents that become empty are dropped. If present, `n_chars` is updated to the remaining text
    length. Rows that share an id are not deduplicated against each other, and rows with a null
    text or id pass through unchanged.
    """
    deduped_docs = with_deduplicated_text(docs)
    if "n_chars" not in deduped_docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, including all duplicates.

    Null or empty texts and benchmark items never match.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids.

    Null or empty text is encoded as a single EOS token. Duplicate rows are packed separately.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    pending_cleanup = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(*pending_cleanup)
        pending_cleanup = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
