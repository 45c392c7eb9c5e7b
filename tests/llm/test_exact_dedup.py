"""Test fuse filters, and check snapshot deduplication against a naive group-by on text.

All texts are synthetic.
"""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import exact_dedup
from quotemill.llm.exact_dedup import (
    Snapshot,
    find_duplicate_groups,
    get_new_documents,
    probe_filters,
    index_snapshot,
)
from quotemill.llm.fuse_filter import FuseFilter
from tests.builders import table
from tests.comparison import tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.stops import unreadable


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 100_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:n_keys], 2))
    assert fuse_filter.may_contain(keys[:n_keys]).all()
    assert fuse_filter.may_contain(keys[n_keys:]).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert n_keys < 300_000 or 8 * len(fuse_filter.cells) / n_keys < 9.5


@pytest.mark.parametrize("digest_bits, n_listed", [(64, 1000), (4, 1000), (4, 2)])
def test_groups_by_exact_content_despite_hash_collisions(
    digest_bits, n_listed, monkeypatch, tmp_path
):
    monkeypatch.setattr(exact_dedup, "DIGEST_BITS", digest_bits)
    monkeypatch.setattr(exact_dedup, "LISTED_WITNESSES", n_listed)
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 7)
    rng = Random(5)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 3) for _ in range(60))]
    ids = [None, *range(60)]
    batches = [
        [(rng.choice(ids), rng.choice(texts)) for _ in range(n)] for n in (20, 70, 30)
    ]
    batches[2] += batches[2][:5] + batches[0][:5]
    snapshots = []
    for batch_id, batch in enumerate(batches):
        docs = table("doc_id bigint, text string", batch).withColumn(
            "digest", F.lit("clashing")
        )
        snapshots.append(index_snapshot(docs, str(tmp_path / str(batch_id)), snapshots))

    doc_ids_by_text = {}
    for doc_id, text in sum(batches, []):
        doc_ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for group in doc_ids_by_text.values():
        group.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected.update(
            (doc_id, group[0], len(group), n == 0) for n, doc_id in enumerate(group)
        )
    assert Counter(tuples(find_duplicate_groups(snapshots).drop("sha256"))) == expected

    added_texts = {text or "" for _, text in batches[1]} - {
        text or "" for _, text in batches[0]
    }
    new_docs = tuples(get_new_documents(snapshots[1]))
    assert sorted(text or "" for _, text, _ in new_docs) == sorted(added_texts)
    assert set(new_docs) <= {(*row, "clashing") for row in batches[1]}


def test_snapshot_can_be_reopened_and_filters_reject_most_unseen_digests(
    spark, tmp_path
):
    docs = documents(map(str, range(3000)))
    path = str(tmp_path / "snapshot")
    with pytest.raises(ValueError, match="no sealed snapshot"):
        Snapshot.open(docs, path)
    index_snapshot(docs, path)
    snapshot = Snapshot.open(docs, path)
    assert (
        probe_filters(snapshot.read("buckets"), [snapshot], n_lanes=3).count() == 3000
    )
    assert probe_filters(spark.range(10_000).toDF("digest"), [snapshot]).count() < 100
    with pytest.raises(ValueError, match="sealed against"):
        index_snapshot(docs, str(tmp_path / "next"), [snapshot, snapshot])


def test_probe_shares_shuffles_across_snapshots_of_different_sizes(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 16)
    snapshots = []
    for size in (10, 0, 40, 200):
        docs = documents(f"text {n} of {size}" for n in range(size))
        snapshots.append(index_snapshot(docs, str(tmp_path / str(size)), snapshots))
    assert [snapshot.seal.n_buckets for snapshot in snapshots] == [1, 1, 4, 16]
    indexed = {
        row
        for snapshot in snapshots
        for row in tuples(snapshot.new_texts(), "origin", "digest")
    }
    digests = table("digest bigint", [(digest,) for _, digest in indexed])

    def run_probe(n_lanes: int) -> tuple[int, list[tuple]]:
        positives = probe_filters(digests, snapshots, n_lanes)
        plan = positives._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("FlatMapCoGroupsInArrow"), tuples(positives)

    n_passes, positives = run_probe(16)
    assert n_passes == 1 and indexed <= set(positives)
    assert len(set(positives)) == len(positives) < len(indexed) + 15
    assert run_probe(4) == (2, positives)
    monkeypatch.setattr(exact_dedup, "SNAPSHOTS_PER_PASS", 1)
    assert run_probe(3) == (4, positives)


def test_incremental_load_reads_only_matching_existing_documents(spark, tmp_path):
    def write_and_index(
        name: str, rows: list[tuple], previous_snapshots: list[Snapshot]
    ) -> Snapshot:
        path = str(tmp_path / name)
        schema = "doc_id bigint, text string"
        table(schema, rows).write.partitionBy("doc_id").parquet(path)
        return index_snapshot(
            spark.read.schema(schema).parquet(path), f"{path}-index", previous_snapshots
        )

    april = write_and_index("april", [(1, "unmatched")], [])
    may = write_and_index(
        "may", [(2, "twice"), (3, "twice"), (4, "other"), (None, "nameless")], [april]
    )
    pruned_files = [
        *tmp_path.glob("april/*/*.parquet"),
        *tmp_path.glob("may/doc_id=[34]/*.parquet"),
    ]
    with unreadable(pruned_files):
        june = write_and_index(
            "june", [(5, "twice"), (6, "nameless"), (7, "new")], [april, may]
        )
    groups = find_duplicate_groups([april, may, june]).where("doc_id >= 5")
    assert tuples(groups, "doc_id", "group_size") == [(5, 3), (6, 2), (7, 1)]


def test_large_texts_differing_only_in_last_byte_are_not_duplicates(tmp_path):
    prefix = "many words " * 400_000
    old = index_snapshot(documents([prefix + "a"]), str(tmp_path / "old"))
    new = index_snapshot(
        documents([prefix + "b", prefix + "a"]), str(tmp_path / "new"), [old]
    )
    groups = tuples(
        find_duplicate_groups([old, new]), "doc_id", "keep_id", "group_size"
    )
    assert groups == [(0, 0, 1), (0, 1, 2), (1, 1, 2)]
