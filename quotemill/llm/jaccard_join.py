"""Group near-duplicate documents by word shingle overlap, using an exact prefix-filter join.

The filters come from PPJoin+ (Xiao et al., 2008). With shingles sorted by ascending frequency, two
similar sets must share a shingle in their prefixes. The position of that shingle bounds their
overlap (positional filter), as does the interleaving of their remaining shingles (suffix filter).

A large group of near duplicates has far more edges than are needed to connect it. Each set is
therefore first compared with the most typical set (the leader) for each of its prefix shingles,
which merges most of such a group into one cluster. The full join then runs only across clusters.
Every skipped pair is already connected, so the components match those of the full similarity graph.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import (
    DOC_KEY,
    to_keyed_rows,
    prepare_for_corpus,
    join_findings,
)
from quotemill.llm.shingle_sets import build_frequency_ordered_sets
from quotemill.operators.components import connected_components
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.session import delete_materialized, materialize

_SUFFIX_PIVOTS = 16


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    ASCII letters are lowercased and text is split on ASCII whitespace. A document's shingle set is
    its distinct n-grams of `width` words, or all of its words as one shingle if it has fewer. Two
    documents share an edge if their Jaccard similarity is at least `threshold_pct` percent.

    A null or blank text has an empty set and matches nothing. A row with a null id is matched as
    usual but never supplies the component id; `component_id` is null if no member has an id.
    """
    return _assign_components(docs, width, threshold_pct).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties are broken by text hash. Rows with the same id and text are deduplicated to one.
    """
    is_canonical = F.col("stays")
    duplicate_keys = (
        _assign_components(docs, width, threshold_pct)
        .groupBy(*DOC_KEY, (F.col("first") == _doc_sort_key()).alias("stays"))
        .count()
        .where(~is_canonical | (F.col("count") > 1))
    )
    rows = join_findings(to_keyed_rows(docs), materialize(duplicate_keys.drop("count")))
    # Only canonical rows with a duplicate key need a second shuffle.
    deduped = rows.where(is_canonical).dropDuplicates(DOC_KEY)
    return rows.where(is_canonical.isNull()).unionByName(deduped).select("row.*")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, as defined by `find_near_duplicate_groups`.

    Returns the edges between sets, as `set_id`, `other` and `jaccard`, and each row's `doc_id` and
    `set_id`, which is null for an empty set. Documents with equal sets are not expanded into pairs.
    Edges can far outnumber documents.
    """
    members, sets = _build_shingle_sets(docs, width, threshold_pct)
    postings = _build_prefix_postings(
        sets.withColumn("cluster", F.col("set_id")).drop("oddness"), threshold_pct
    )
    candidates = (
        _find_cross_cluster_pairs(postings).select(*_ordered_pair_columns()).distinct()
    )
    edges = _verify_pairs(candidates, sets, threshold_pct).where(
        F.col("jaccard").isNotNull()
    )
    return edges, members.select("doc_id", "set_id")


def _build_shingle_sets(
    docs: DataFrame, width: int, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    prepare_for_corpus(docs.sparkSession)
    return build_frequency_ordered_sets(docs, width, threshold_pct)


def _doc_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)


def _assign_components(docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Return each row's `DOC_KEY`, `size` and `first`, the smallest sort key in its component."""
    members, sets = _build_shingle_sets(docs, width, threshold_pct)
    roots = connected_components(_find_spanning_edges(sets, threshold_pct)).toDF(
        "set_id", "root"
    )
    delete_materialized(sets)
    is_empty = F.col("set_id").isNull()
    doc_roots = materialize(
        members.where(~is_empty)
        .join(roots, "set_id", "left")
        .select(*DOC_KEY, "size", F.coalesce("root", "set_id").alias("root"))
    )
    min_keys = doc_roots.groupBy("root").agg(F.min(_doc_sort_key()).alias("first"))
    empty_docs = members.where(is_empty).select(
        *DOC_KEY, "size", _doc_sort_key().alias("first")
    )
    return (
        doc_roots.join(prepare_for_skew_join(min_keys), "root")
        .drop("root")
        .unionByName(empty_docs)
    )


def _find_spanning_edges(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return enough verified edges to connect all similar sets."""
    leader_pairs = materialize(
        _verify_pairs(
            _find_leader_pairs(_build_prefix_postings(sets, threshold_pct)),
            sets,
            threshold_pct,
        )
    )
    is_similar = F.col("jaccard").isNotNull()
    matches_by_set = leader_pairs.where(is_similar).groupBy("set_id")
    clusters = materialize(
        matches_by_set.agg(F.min_by("other", "oddness").alias("cluster"))
    )

    clustered = sets.join(clusters, "set_id", "left")
    clustered = clustered.withColumn("cluster", F.coalesce("cluster", "set_id"))
    postings = materialize(
        _build_prefix_postings(clustered.drop("oddness"), threshold_pct)
    )
    unverified_pairs = (
        _find_cross_cluster_pairs(postings)
        .select(*_ordered_pair_columns(), F.lit(False).alias("tried"))
        .unionByName(
            leader_pairs.select(*_ordered_pair_columns(), F.lit(True).alias("tried"))
        )
        .groupBy("set_id", "other")
        .agg(F.bool_or("tried").alias("tried"))
        .where(~F.col("tried"))
    )
    pairs = leader_pairs.unionByName(
        _verify_pairs(unverified_pairs, sets, threshold_pct), allowMissingColumns=True
    )
    return pairs.where(is_similar).select("set_id", "other")


def _ordered_pair_columns() -> list[Column]:
    id_cols = "set_id", "other"
    return [F.least(*id_cols).alias("set_id"), F.greatest(*id_cols).alias("other")]


def _build_prefix_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build a posting for each shared `shingle` in a set's prefix, with the `previous` shingle.

    `reach` is the maximum size of a similar set if this is the first shingle the two share.
    It acts as the length filter at the first position and as the positional filter after that.
    """
    size, pos = F.col("size"), F.col("at")
    n_shared = F.size("shared")
    prefix_length = n_shared - F.expr(f"({threshold_pct} * size + 99) div 100") + 1
    n_remaining = n_shared.cast("long") - pos
    passthrough_cols = [name for name in sets.columns if name != "shared"]
    exploded = sets.withColumn(
        "at", F.explode(F.sequence(F.lit(0), prefix_length.cast("int") - 1))
    )
    return exploded.select(
        *passthrough_cols,
        F.get("shared", pos).alias("shingle"),
        F.get("shared", pos - 1).alias("previous"),
        F.floor(
            ((100 + threshold_pct) * n_remaining - threshold_pct * size) / threshold_pct
        ).alias("reach"),
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [
        F.col("set_id").alias("other"),
        *(F.col(n).alias(f"other_{n}") for n in names),
    ]


def _is_candidate_pair() -> Column:
    """Match distinct sets within each other's size bound, unless paired on the previous shingle."""
    same_previous = F.coalesce(
        F.col("previous") == F.col("other_previous"), F.lit(False)
    )
    within_size_bounds = (F.col("size") <= F.col("other_reach")) & (
        F.col("other_size") <= F.col("reach")
    )
    return within_size_bounds & ~same_previous & (F.col("set_id") != F.col("other"))


def _find_leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the leader (lowest `oddness`) of each of its prefix shingles, as `other`."""
    leader = F.min(
        F.struct("oddness", *_alias_as_other("size", "reach", "previous"))
    ).alias("leader")
    leaders = postings.groupBy("shingle").agg(leader).select("shingle", "leader.*")
    pairs = postings.drop("oddness").join(prepare_for_skew_join(leaders), "shingle")
    return (
        pairs.where(_is_candidate_pair())
        .select("set_id", "other", "oddness")
        .distinct()
    )


def _find_cross_cluster_pairs(postings: DataFrame) -> DataFrame:
    """Return all pairs of sets in different clusters that pass the prefix filters.

    Only the smaller set of a pair is indexed, using the shorter prefix where `reach` >= `size`.
    Each probe is checked against a cluster's size bounds before being joined with its members.
    """
    size = F.col("size")
    max_other_size = F.col("reach")
    indexed = postings.where(max_other_size >= size)
    indexed = indexed.select(
        "shingle", *_alias_as_other("cluster", "size", "reach", "previous")
    )
    cluster_bounds = indexed.groupBy("shingle", "other_cluster").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
    )
    probes = postings.join(prepare_for_skew_join(cluster_bounds), "shingle").where(
        (F.col("cluster") != F.col("other_cluster"))
        & (F.col("least_size") <= F.least(size, max_other_size))
        & (size <= F.col("most_reach"))
    )
    pairs = probes.join(indexed, ["shingle", "other_cluster"])
    return pairs.where((F.col("other_size") <= size) & _is_candidate_pair())


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Add `jaccard` to distinct (`set_id`, `other`) pairs. It is null below the threshold."""

    @F.arrow_udf("double")
    def jaccard(
        xs: pa.Array, x_sizes: pa.Array, ys: pa.Array, y_sizes: pa.Array
    ) -> pa.Array:
        rows = zip(
            _to_numpy_rows(xs),
            x_sizes.to_pylist(),
            _to_numpy_rows(ys),
            y_sizes.to_pylist(),
        )
        return pa.array(
            [jaccard_similarity(*row, threshold_pct) for row in rows], pa.float64()
        )

    joined = pairs.join(sets.select("set_id", "size", "shared"), "set_id")
    joined = joined.join(sets.select(*_alias_as_other("size", "shared")), "other")
    similarity = jaccard("shared", "size", "other_shared", "other_size")
    return joined.select(*pairs.columns, similarity.alias("jaccard"))


def _to_numpy_rows(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_pylist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def jaccard_similarity(
    x: np.ndarray, x_size: int, y: np.ndarray, y_size: int, threshold_pct: int
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below `threshold_pct` percent.

    `x` and `y` are the sets' sorted shared shingles. The suffix filter runs first: pivots from `x`
    split both arrays into aligned partitions, and the shorter side bounds each partition's overlap.
    """
    min_overlap = -(-threshold_pct * (x_size + y_size) // (100 + threshold_pct))
    pivot_indices = np.arange(0, len(x), len(x) // _SUFFIX_PIVOTS + 1)
    x_partition_sizes = np.diff(pivot_indices, append=len(x))
    y_partition_sizes = np.diff(y.searchsorted(x[pivot_indices]), append=len(y))
    if np.minimum(x_partition_sizes, y_partition_sizes).sum() < min_overlap:
        return None
    overlap = np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x)
    return overlap / (x_size + y_size - overlap) if overlap >= min_overlap else None
