"""Training utilities shared by both classifiers: bounded stratified sampling and an optimiser."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.documents import doc_id, text_bytes
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.session import delete_materialized, materialize


class Sample(NamedTuple):
    """Sampled texts sorted by label. The texts for label i are `texts[bounds[i]:bounds[i + 1]]`.

    `totals` holds each label's document count in the full corpus.
    """

    labels: list
    totals: list[int]
    bounds: np.ndarray
    texts: pa.Array


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Return a roughly class-balanced sample of whole texts for `labels` (`doc_id`, `label`).

    Samples at most `max_rows` rows, starting with one per label. `max_bytes` is split evenly across
    labels, but each keeps its first text regardless of size, so long texts never exclude a label.

    Sampling is deterministic given the ids. Rows with a null id or label are ignored, duplicate rows
    count once, and a document with multiple labels is an example of each.
    """
    valid_labels = labels.select(doc_id(), "label").dropna().distinct()
    valid_labels = valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double")
    label_stats = valid_labels.groupBy("label").agg(
        F.count("*").alias("total"), F.min(id_hash).alias("first_lot")
    )
    sample_key = (id_hash - F.col("first_lot")) * F.col("total")
    sort_cols = ["turn", "doc_id", "label"]
    candidates = valid_labels.join(
        prepare_for_skew_join(label_stats), "label"
    ).withColumn("turn", sample_key)
    texts = materialize(
        docs.select(doc_id(), text_bytes())
        .join(F.broadcast(candidates.orderBy(*sort_cols).limit(max_rows)), "doc_id")
        .groupBy(*sort_cols, "total")
        .agg(F.min("text").alias("text"), F.octet_length(F.min("text")).alias("size"))
    )

    max_bytes_per_label = max_bytes / max(texts.select("label").distinct().count(), 1)
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(*sort_cols)
    )
    is_selected = (cumulative_bytes <= max_bytes_per_label) | (
        cumulative_bytes == F.col("size")
    )
    selected = texts.select("doc_id", "label", is_selected.alias("fits")).where("fits")
    table = texts.join(
        F.broadcast(selected), ["doc_id", "label"], "left_semi"
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    delete_materialized(texts)
    bounds = arrays.run_bounds(table["label"].to_numpy())
    first_rows = table.take(bounds[:-1])
    texts = table["text"].combine_chunks()
    return Sample(
        first_rows["label"].to_pylist(), first_rows["total"].to_pylist(), bounds, texts
    )


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates parameters in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
