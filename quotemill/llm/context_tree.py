"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has its own tree,
where a node at depth d represents the preceding d bytes. A node's weighted probability is the mean
of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities,
so the root mixes all prunings of the tree. With fixed counts, the next bit's probability at a node is

    own * estimate + (1 - own) * probability at the child,

where `own` is the fraction of the node's weighted probability contributed by its KT estimate.

A gram is a byte and its context packed into an integer: the byte in the most significant position,
followed by the preceding bytes, most recent first.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Subtrees rooted at this depth are weighted in tasks. The levels above have at most 65,535 nodes.
SPLIT_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_SHARD = 100_000
MIN_SHARDS = 32


class _Level(NamedTuple):
    """The nodes at one depth. A node ID packs its decision followed by its context."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None = None
    own: np.ndarray | None = None


def gram_log_probabilities(grams: DataFrame, n_grams: int, depth: int) -> DataFrame:
    """Add `log10_p` to distinct grams, given their `key` and training `count` (which may be 0).

    Grams are sharded by their two most recent context bytes. Counts are pre-aggregated, so a
    subtree has at most 256 ** (depth - 1) rows regardless of how frequent its context is.
    """
    subtree = F.shiftright("key", 8 * (depth - SPLIT_DEPTH)) % (1 << 8 * SPLIT_DEPTH)
    shard = F.pmod(F.hash(subtree), max(MIN_SHARDS, n_grams // GRAMS_PER_SHARD))
    shards = grams.select("key", "count", shard.alias("shard")).groupBy("shard")

    def summarize_subtrees(table: pa.Table) -> pa.Table:
        roots = [root[:4] for root, *_ in _compute_subtree_weights(table, depth)]
        node, zeros, ones, log_weighted = map(np.concatenate, zip(*roots))
        return pa.table(
            {"parent": node >> 8, "zeros": zeros, "ones": ones, "log": log_weighted}
        )

    totals = (
        shards.applyInArrow(
            summarize_subtrees, "parent long, zeros double, ones double, log double"
        )
        .groupBy("parent")
        .sum("zeros", "ones", "log")
        .toArrow()
    )
    parent, *sums = (column.to_numpy() for column in totals.columns)
    depth_one_level, _ = _build_level(parent, *sums)
    depth_zero_level, _ = _build_level(depth_one_level.node >> 8, *depth_one_level[1:4])

    def score_grams(table: pa.Table) -> pa.Table:
        log10_p = np.zeros(len(table))
        for root, node_indices, bit, probability in _compute_subtree_weights(
            table, depth
        ):
            node = root.node[node_indices]
            for level in (depth_one_level, depth_zero_level):
                node = node >> 8
                probability = _mix_probabilities(
                    level, np.searchsorted(level.node, node), bit, probability
                )
            log10_p += np.log10(probability)
        return pa.table(
            {"key": table["key"], "count": table["count"], "log10_p": log10_p}
        )

    return shards.applyInArrow(score_grams, "key long, count long, log10_p double")


def _compute_subtree_weights(table: pa.Table, depth: int) -> Iterator[tuple]:
    """For each of the eight bits, yield the level at `SPLIT_DEPTH` along with each gram's node
    index in that level, its bit value, and the subtree's probability for that bit."""
    grams = table["key"].to_numpy()
    counts = table["count"].to_numpy().astype(float)
    byte = grams >> 8 * depth
    context = grams & (1 << 8 * depth) - 1
    for prefix_length in range(8):
        decision = (byte | 0x100) >> 8 - prefix_length
        bit = (byte >> 7 - prefix_length & 1).astype(bool)
        level, node_indices = _build_level(
            decision << 8 * depth | context, counts * ~bit, counts * bit
        )
        probability = _mix_probabilities(level, node_indices, bit, 0.0)
        for _ in range(depth - SPLIT_DEPTH):
            level, parent_indices = _build_level(level.node >> 8, *level[1:4])
            node_indices = parent_indices[node_indices]
            probability = _mix_probabilities(level, node_indices, bit, probability)
        yield level, node_indices, bit, probability


def _build_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> tuple[_Level, np.ndarray]:
    """Aggregate rows by node and return the level and each row's node index.

    Omit `log_children` for leaves.
    """
    node, node_indices = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(node_indices, zeros)
    ones = np.bincount(node_indices, ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    ) - math.log(math.pi)
    if log_children is None:
        return _Level(node, zeros, ones, log_kt, np.ones(len(node))), node_indices
    log_sum = np.logaddexp(log_kt, np.bincount(node_indices, log_children))
    return (
        _Level(node, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum)),
        node_indices,
    )


def _mix_probabilities(
    level: _Level,
    node_indices: np.ndarray,
    bit: np.ndarray,
    child_probability: np.ndarray | float,
) -> np.ndarray:
    zeros = level.zeros[node_indices]
    ones = level.ones[node_indices]
    kt_weight = level.own[node_indices]
    estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
    return kt_weight * estimate + (1 - kt_weight) * child_probability


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
