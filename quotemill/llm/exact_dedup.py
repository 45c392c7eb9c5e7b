"""Incremental exact deduplication for a corpus ingested in batches.

Each batch is committed as an immutable *snapshot*. Its documents stay in place. Its index
partitions the digests of its new texts into buckets, each with a static binary fuse filter.

The distinct digests of an incoming batch are probed against those filters. Only the positives are
joined with the buckets, and the matching texts are then compared byte by byte. Duplicates within
the batch are grouped separately, also by their bytes. Digests therefore only identify candidates:
unique texts are not copied, and distinct texts with colliding digests are kept separate, numbered
as `variant` 0, 1 and so on in byte order.

Bucket counts are powers of two, so snapshots of similar size share the same partitioning. A batch
is shuffled once for all such snapshots, and a single join covers the buckets of every snapshot.

For each text, a bucket stores a representative id (*witness*): the smallest id with that text.
Stored texts are fetched by those ids, so a batch hashes only the existing documents it matches and
does not read the documents of snapshots without a match.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.folders import Folder
from quotemill.llm.bloom import filter_definite_non_matches, filter_possible_matches
from quotemill.llm.documents import doc_id, prepare_for_corpus, text
from quotemill.llm.fuse_filter import FuseFilter
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.session import (
    delete_materialized,
    materialize,
    new_scratch_path,
    write_parquet,
)

DIGEST_BITS = 64
# Approximate maximum digests per task when building or probing a filter, regardless of batch size.
BUCKET_DIGESTS = 1 << 20
# Maximum snapshots probed per pass. A task holds one filter (about 1 MB) from each.
SNAPSHOTS_PER_PASS = 32
# Maximum representative ids fetched with an IN predicate, which lets the reader skip pages.
LISTED_WITNESSES = 1 << 10
# A text is identified by its digest and variant in the snapshot where it first appeared.
_TEXT_ID = ["digest", "origin", "variant"]
_PART_SCHEMAS = {
    "members": "doc_id long, row_no long, sha256 binary, digest long, origin int, variant int",
    "buckets": "bucket long, digest long, origin int, variant int, doc_id long",
    "filters": "bucket long, seed long, segment_bits long, cells binary",
}
_MANIFEST_NAME = "_sealed"


@dataclass(frozen=True)
class SnapshotManifest:
    """A snapshot's generation number and bucket count, written last to commit its index."""

    generation: int
    n_buckets: int


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of documents and the path to its index."""

    docs: DataFrame
    path: str
    seal: SnapshotManifest

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Open the snapshot `index_snapshot` built for `docs`. Raise ValueError if incomplete."""
        folder = Folder(prepare_for_corpus(docs.sparkSession), path)
        if not folder.exists(_MANIFEST_NAME):
            raise ValueError(f"{path} holds no sealed snapshot")
        return cls(
            docs,
            folder.path,
            SnapshotManifest(**json.loads(folder.read_note(_MANIFEST_NAME))),
        )

    def read(self, table: str) -> DataFrame:
        """Read an index table: `members` (per row), `buckets` (per text) or `filters` (per bucket)."""
        return self.docs.sparkSession.read.schema(_PART_SCHEMAS[table]).parquet(
            f"{self.path}/{table}"
        )

    def new_texts(self) -> DataFrame:
        """Return the `buckets` rows for texts that appear in no earlier snapshot."""
        return self.read("buckets").where(F.col("origin") == self.seal.generation)


def index_snapshot(
    docs: DataFrame, path: str, prior_snapshots: Sequence[Snapshot] = ()
) -> Snapshot:
    """Index a batch at a new `path`, finding duplicates within it and in all `prior_snapshots`.

    Texts are compared byte by byte, regardless of length; a null text equals an empty one.
    """
    spark = prepare_for_corpus(docs.sparkSession)
    generations = {snapshot.seal.generation for snapshot in prior_snapshots}
    if len(generations) < len(prior_snapshots):
        raise ValueError(
            "each earlier snapshot must have been sealed against those before it"
        )
    generation = max(generations, default=0) + 1
    doc_hashes = materialize(_with_digest(docs).drop("text"))
    digests = materialize(
        doc_hashes.groupBy("digest").agg((F.count("*") > 1).alias("repeated"))
    )
    n_buckets = 1 << (digests.count() // BUCKET_DIGESTS).bit_length()

    temp_dfs = [doc_hashes, digests]
    matched_text_dfs = []
    candidate_digests = digests.where("repeated").select("digest")
    if prior_snapshots:
        temp_dfs.append(
            matches := materialize(_look_up(digests, n_buckets, prior_snapshots))
        )
        candidate_digests = candidate_digests.union(matches.select("digest"))
        matched_text_dfs = _read_matched_texts(prior_snapshots, matches)
    variants = materialize(_get_text_variants(docs, candidate_digests))

    batch_variants = variants.withColumnRenamed("variant", "own")
    empty_df = variants.withColumn("origin", F.lit(0)).limit(0)
    stored_texts = reduce(DataFrame.unionByName, matched_text_dfs, empty_df)
    existing_variants = batch_variants.join(
        stored_texts.hint("merge"), ["digest", "text"]
    ).drop("text")
    members = (
        _with_own_variant(doc_hashes, docs, batch_variants)
        .join(existing_variants, ["digest", "own"], "left")
        .withColumn("origin", F.coalesce("origin", F.lit(generation)))
        .withColumn("variant", F.coalesce("variant", "own"))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    snapshot = Snapshot(docs, path.rstrip("/"), SnapshotManifest(generation, n_buckets))
    write_parquet(members.drop("own"), f"{snapshot.path}/members")
    delete_materialized(*temp_dfs, variants)
    _write_buckets(snapshot)
    Folder(spark, path).write_note(_MANIFEST_NAME, json.dumps(asdict(snapshot.seal)))
    return snapshot


def index_in_batches(docs: DataFrame, n_batches: int = 3) -> list[Snapshot]:
    """Split a table into id ranges and index each in shared storage. Null ids go in the first."""
    quantiles = [n / n_batches for n in range(n_batches)]
    lower_bounds = (
        docs.agg(F.percentile_approx(doc_id(), quantiles, 100)).first()[0] or []
    )
    batches = []
    remaining = docs
    id_col = F.col("doc_id")
    for boundary in sorted(set(lower_bounds))[1:]:
        batches.append(remaining.where(id_col.isNull() | (id_col < boundary)))
        remaining = docs.where(id_col >= boundary)
    snapshots = []
    for batch in [*batches, remaining]:
        snapshots.append(
            index_snapshot(
                batch, new_scratch_path(docs.sparkSession, "snapshot"), snapshots
            )
        )
    return snapshots


def find_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `sha256` for each row of the snapshots.

    Exactly one row is kept per duplicate group: the one with the largest id, with null ids sorting
    lowest. Ties go to the row indexed last. Only the indexes are read.
    """
    members = _union_snapshots(snapshots, "members")
    row_key = F.struct("doc_id", "generation", "row_no")
    groups = members.groupBy(*_TEXT_ID).agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("size")
    )
    return members.join(prepare_for_skew_join(groups), _TEXT_ID).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (row_key == F.col("keeper")).alias("kept"),
        "sha256",
    )


def get_new_documents(snapshot: Snapshot) -> DataFrame:
    """Return the row with the largest id for each text first seen in this snapshot."""
    generation = snapshot.seal.generation
    members = snapshot.read("members")
    is_duplicate = (F.count("*") > 1) | (F.min("origin") < generation)
    duplicate_digests = (
        members.groupBy("digest").agg(is_duplicate.alias("shared")).where("shared")
    )
    rows = _with_digest(snapshot.docs, F.struct("*").alias("row"))
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("text")) - 1
    deduped = (
        filter_possible_matches(rows, duplicate_digests, "digest")
        .groupBy("digest", "text")
        .agg(F.max_by("row", F.struct("doc_id")).alias("row"))
        .withColumn("variant", variant)
        .join(snapshot.new_texts(), ["digest", "variant"], "left_semi")
    )
    return deduped.select("row.*").union(
        filter_definite_non_matches(rows, duplicate_digests, "digest").select("row.*")
    )


def _with_digest(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text`, `sha256`, `digest` (its first `DIGEST_BITS` bits) and `extra_cols`."""
    sha256_hex = F.sha2(text(), 256)
    hash_prefix = F.conv(F.substring(sha256_hex, 1, 16), 16, -10).cast("long")
    digest = F.shiftright(hash_prefix, 64 - DIGEST_BITS).alias("digest")
    sha256 = F.unhex(sha256_hex).alias("sha256")
    return docs.select(doc_id(), text().alias("text"), sha256, digest, *extra_cols)


def _bucket(snapshot: Snapshot) -> Column:
    return F.pmod("digest", F.lit(snapshot.seal.n_buckets)).alias("bucket")


def _union_snapshots(snapshots: Sequence[Snapshot], table: str) -> DataFrame:
    """Union one index table across snapshots, adding the `SnapshotManifest` fields as columns."""
    dfs = [
        snapshot.read(table).withColumns(
            {k: F.lit(v) for k, v in asdict(snapshot.seal).items()}
        )
        for snapshot in snapshots
    ]
    return reduce(DataFrame.unionByName, dfs)


def _look_up(
    digests: DataFrame, n_buckets: int, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the bucket rows matching `digests`. `n_buckets` is the incoming batch's bucket count."""
    positives = probe_filters(digests, snapshots, n_buckets)
    buckets = _union_snapshots(snapshots, "buckets").select(
        "generation", *_TEXT_ID, "doc_id"
    )
    # Avoid a semi join: Spark would push it into each branch of the union, repeating the probe.
    return buckets.join(positives, ["generation", "digest"])


def probe_filters(
    digests: DataFrame, snapshots: Sequence[Snapshot], n_lanes: int = 1
) -> DataFrame:
    """Pair each distinct `digest` with the `generation` of each snapshot that may contain it.

    Filters grow with the corpus and are never broadcast. Digests are split into at least `n_lanes`
    partitions (lanes), so each lane maps to one bucket per snapshot and receives its filter.
    """
    snapshots_by_lane_count = defaultdict(list)
    for snapshot in snapshots:
        snapshots_by_lane_count[
            ceil(n_lanes / snapshot.seal.n_buckets) * snapshot.seal.n_buckets
        ].append(snapshot)
    pass_results = [
        _probe_filter_group(digests, chunk, lane_count)
        for lane_count, group in snapshots_by_lane_count.items()
        for chunk in batched(group, SNAPSHOTS_PER_PASS)
    ]
    return reduce(DataFrame.union, pass_results)


def _probe_filter_group(
    digests: DataFrame, snapshots: Sequence[Snapshot], n_lanes: int
) -> DataFrame:
    """Probe filters in one shuffle. `n_lanes` must be a multiple of each snapshot's bucket count."""

    def probe(digest_table: pa.Table, filter_table: pa.Table) -> pa.Table:
        keys = digest_table["digest"].to_numpy()
        positives = []
        for row in filter_table.to_struct_array():
            fuse_filter = FuseFilter(
                *(row[field].as_py() for field in FuseFilter._fields)
            )
            positives.append(keys[fuse_filter.may_contain(keys)])
        generation = (
            filter_table["generation"]
            .to_numpy()
            .repeat([len(hits) for hits in positives])
        )
        digest = np.concatenate([keys[:0], *positives])
        return pa.table({"generation": generation, "digest": digest})

    probe_keys = digests.select(
        "digest", F.pmod("digest", F.lit(n_lanes)).alias("lane")
    )
    lanes = F.explode(F.sequence("bucket", F.lit(n_lanes - 1), "n_buckets"))
    filters = _union_snapshots(snapshots, "filters").withColumn("lane", lanes)
    cogrouped = probe_keys.groupBy("lane").cogroup(filters.groupBy("lane"))
    return cogrouped.applyInArrow(probe, "generation int, digest long")


def _get_text_variants(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return `digest`, `variant` and `text` for each distinct text whose digest is in `digests`.

    Partial aggregation deduplicates texts before the shuffle, and a digest has multiple texts only
    after a hash collision.
    """
    texts = filter_possible_matches(_with_digest(docs), digests, "digest")
    return (
        texts.groupBy("digest")
        .agg(F.sort_array(F.collect_set("text")).alias("texts"))
        .join(digests, "digest", "left_semi")
        .select("digest", F.posexplode("texts").alias("variant", "text"))
    )


def _read_matched_texts(
    snapshots: Sequence[Snapshot], matches: DataFrame
) -> list[DataFrame]:
    """Call `_read_stored_texts` on only those snapshots where a matched text first appeared."""
    origins = {row.origin for row in matches.select("origin").distinct().collect()}
    return [
        _read_stored_texts(
            snapshot, matches.where(F.col("generation") == snapshot.seal.generation)
        )
        for snapshot in snapshots
        if snapshot.seal.generation in origins
    ]


def _read_stored_texts(snapshot: Snapshot, matches: DataFrame) -> DataFrame:
    """Read the `text` of each match that first appeared in this snapshot.

    Representatives of older texts with the same digest are also read, as they affect variant numbers.
    """
    text_ids = matches.where(F.col("origin") == snapshot.seal.generation).select(
        *_TEXT_ID
    )
    texts = _get_text_variants(
        _filter_candidate_docs(snapshot.docs, matches), text_ids.select("digest")
    )
    return texts.join(text_ids, ["digest", "variant"])


def _filter_candidate_docs(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all documents whose id is in `matches`, possibly with a few false positives."""
    docs = docs.select(doc_id(), "text")
    ids = [row.doc_id for row in matches.select("doc_id").take(LISTED_WITNESSES + 1)]
    if len(ids) > LISTED_WITNESSES:
        return filter_possible_matches(docs, matches, "doc_id")
    id_filter = F.col("doc_id").isin(
        [match_id for match_id in ids if match_id is not None]
    )
    return docs.where(id_filter | F.isnull("doc_id") if None in ids else id_filter)


def _with_own_variant(
    doc_hashes: DataFrame, docs: DataFrame, variants: DataFrame
) -> DataFrame:
    """Add `own`, each row's variant within its batch. Only digest collisions need text comparison."""
    collisions = variants.where(F.col("own") > 0).select("digest")
    resolved = filter_possible_matches(_with_digest(docs), collisions, "digest").join(
        filter_possible_matches(variants, collisions, "digest"),
        ["digest", "text"],
        "left",
    )
    non_colliding = filter_definite_non_matches(doc_hashes, collisions, "digest")
    return (
        resolved.drop("text")
        .unionByName(non_colliding, allowMissingColumns=True)
        .fillna({"own": 0})
    )


def _write_buckets(snapshot: Snapshot) -> None:
    def build_filter(bucket: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(bucket["digest"].to_numpy())
        return pa.Table.from_pylist(
            [{"bucket": bucket["bucket"][0].as_py(), **fuse_filter._asdict()}]
        )

    texts = (
        snapshot.read("members").groupBy(*_TEXT_ID).agg(F.min("doc_id").alias("doc_id"))
    )
    write_parquet(texts.select(_bucket(snapshot), "*"), f"{snapshot.path}/buckets")
    buckets = snapshot.new_texts().select("bucket", "digest").groupBy("bucket")
    write_parquet(
        buckets.applyInArrow(build_filter, _PART_SCHEMAS["filters"]),
        f"{snapshot.path}/filters",
    )
