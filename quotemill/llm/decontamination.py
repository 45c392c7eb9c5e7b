"""Detect benchmark items in training documents, using only Spark SQL.

An item's containment in a document is the fraction of its shingles found in that document. Jaccard
similarity would be near zero for a short item in a long text, so only the item is sketched: its
signature is its smallest shingle hashes, which are probed with each document's hashes. Hashes are
ordered first by ascending item frequency, so a prompt shared by many items stays out of signatures.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and a partition's upper bound
sets its signature length. Here that length exceeds the number of shingles a match may be missing,
so there are no false negatives. Candidates are then verified against the actual shingles. Items
with the same words are deduplicated by their `wording` hash, then searched for and verified once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bloom import filter_possible_matches
from quotemill.llm.documents import (
    DOC_KEY,
    doc_key,
    join_on_doc_key,
    to_keyed_rows,
    positions,
    prepare_for_corpus,
    shingles,
    text,
    join_findings,
    words,
)
from quotemill.operators.rows import prepare_for_skew_join, with_columns_evaluated_once
from quotemill.session import delete_materialized, materialize

# Minimum signature hits in a document that contains an item, if the item has enough rare hashes.
GUARANTEED_HITS = 3
# A larger index uses a shuffle join, with a Bloom filter applied first.
MAX_BROADCAST_HASHES = 2_000_000
_WORD = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each `doc_id` with `matches`: the `item_id` and `containment` of each contained item.

    `benchmark` has `item_id` and `text`. Texts are lower-cased, and words are runs of letters and
    digits. A document contains an item if it has at least `min_percent` percent of the item's
    distinct shingles of `width` words. A shorter item is a single shingle and must match in full.

    Items and documents with null text or no words never match. Duplicate items are
    reported once.
    """
    item_ids = _with_wording_hash(benchmark).select("wording", "item_id").distinct()
    matches = (
        _find_contained_items(docs, benchmark, width, min_percent)
        .join(item_ids, "wording")
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "containment"))).alias(
                "matches"
            )
        )
    )
    joined = join_on_doc_key(docs.select(*doc_key()), materialize(matches), "left")
    return joined.select("doc_id", F.coalesce("matches", F.array()).alias("matches"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the documents for which `find_contamination` finds no matches."""
    joined = join_findings(
        to_keyed_rows(docs), _find_contained_items(docs, benchmark, width, min_percent)
    )
    return joined.where(F.col("wording").isNull()).select("row.*")


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return `DOC_KEY`, `wording` and `containment` for each matching (document, wording) pair."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    prepare_for_corpus(docs.sparkSession)
    items = materialize(_build_signatures(benchmark, width, min_percent))
    hash_counts_by_width = dict(
        items.groupBy("width").agg(F.sum(F.size("signature"))).collect()
    )
    widths = sorted(hash_counts_by_width) or [width]
    can_broadcast = sum(hash_counts_by_width.values()) <= MAX_BROADCAST_HASHES

    candidates = materialize(_find_candidates(docs, items, widths, can_broadcast))
    verified = materialize(
        _verify_candidates(docs, items, candidates, widths, min_percent)
    )
    delete_materialized(items, candidates)
    return verified


def _tokenize(content: Column) -> Column:
    return words(F.lower(content), _WORD)


def _with_wording_hash(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", _tokenize(text()).alias("words"))
    return items.withColumn("wording", F.xxhash64("words"))


def _hash_shingle_at(tokens: Column, start: Column, width: int) -> Column:
    """Hash `width` tokens beginning at `start`. Out-of-range positions do not affect the hash."""
    return F.xxhash64(*(F.get(tokens, start + i) for i in range(width)))


def _build_signatures(benchmark: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each `wording` with its `shingles`, `signature` and candidate threshold `min_hits`."""
    tokens, size = F.col("words"), F.size("shingles")

    def get_max_missing(n_shingles: Column) -> Column:
        return F.floor(n_shingles.cast("long") * (100 - min_percent) / 100).cast("int")

    starts = positions(F.size(tokens) - F.col("width") + 1)
    hashes = F.array_distinct(
        F.transform(starts, lambda start: _hash_shingle_at(tokens, start, width))
    )
    distinct_items = (
        _with_wording_hash(benchmark)
        .drop("item_id")
        .distinct()
        .where(F.size(tokens) > 0)
        .withColumn("width", F.least(F.size(tokens), F.lit(width)))
    )
    item_hashes = distinct_items.select("wording", F.explode(hashes).alias("hash"))
    frequencies = item_hashes.groupBy("hash").agg(F.count("*").alias("holders"))
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "hash"))).alias(
        "ranked"
    )
    ranked = (
        item_hashes.join(prepare_for_skew_join(frequencies), "hash")
        .groupBy("wording")
        .agg(rarest_first)
    )

    # The signature needs one more hash than a match may be missing. Extra hashes only improve
    # selectivity, so drop those that are more frequent than the last required one.
    partition_bound = F.pow(2, F.ceil(F.log2(size)))
    longest_prefix = F.slice(
        "ranked", 1, get_max_missing(partition_bound) + GUARANTEED_HITS
    )
    max_frequency = F.get("ranked", get_max_missing(size))["holders"]
    signature = F.filter(
        longest_prefix, lambda entry: entry["holders"] <= F.col("most_holders")
    )["hash"]
    shingled = distinct_items.withColumn(
        "shingles", F.array_distinct(shingles(tokens, F.col("width")))
    )
    return (
        with_columns_evaluated_once(
            shingled.join(ranked, "wording"), most_holders=max_frequency
        )
        .select("wording", "width", "shingles", signature.alias("signature"))
        .withColumn("min_hits", F.size("signature") - get_max_missing(size))
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, widths: list[int], can_broadcast: bool
) -> DataFrame:
    """Return the (`DOC_KEY`, `wording`) pairs with at least `min_hits` signature hits."""
    index = items.select("wording", "min_hits", F.explode("signature").alias("hash"))
    tokenized = docs.select(*doc_key(), _tokenize(text()).alias("words"))
    tokens, start = F.col("words"), F.col("at")
    hashes = F.array(*(_hash_shingle_at(tokens, start, width) for width in widths))
    probes = tokenized.withColumn("at", F.explode(positions(F.size(tokens))))
    probes = probes.select(*DOC_KEY, F.explode(hashes).alias("hash"))
    if can_broadcast:
        hits = probes.join(F.broadcast(index), "hash")
    else:
        hits = filter_possible_matches(probes, index, "hash").join(index, "hash")
    return (
        hits.distinct()
        .groupBy(*DOC_KEY, "wording", "min_hits")
        .count()
        .where(F.col("count") >= F.col("min_hits"))
        .select(*DOC_KEY, "wording")
    )


def _verify_candidates(
    docs: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    widths: list[int],
    min_percent: int,
) -> DataFrame:
    """Return the candidates whose exact shingle containment is at least `min_percent`."""
    candidate_docs = filter_possible_matches(
        docs.select(*doc_key(), text().alias("text")), candidates, *DOC_KEY
    )
    tokenized = with_columns_evaluated_once(
        candidate_docs, words=_tokenize(F.col("text"))
    )
    distinct_shingles = F.array_distinct(
        F.concat(*(shingles(F.col("words"), width) for width in widths))
    )
    size = F.size("shingles").cast("long")
    shingle = F.explode("shingles")
    item_shingles = items.select(
        "wording", size.alias("size"), shingle.alias("shingle")
    )
    doc_shingles = filter_possible_matches(
        tokenized.select(*DOC_KEY, F.explode(distinct_shingles).alias("shingle")),
        item_shingles,
        "shingle",
    )

    key = F.struct(*DOC_KEY).alias("key")
    return (
        candidates.select(key, "wording")
        .join(item_shingles, "wording")
        .join(
            doc_shingles.select(key, "shingle").distinct(),
            ["key", "shingle"],
            "left_semi",
        )
        .groupBy("key", "wording", "size")
        .count()
        .where(100 * F.col("count") >= min_percent * F.col("size"))
        .select(
            "key.*", "wording", (F.col("count") / F.col("size")).alias("containment")
        )
    )
