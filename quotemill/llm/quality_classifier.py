"""Score document quality with a byte-level convolutional network.

Each text is split into overlapping chunks, so no filter window is lost at a chunk boundary. The
bytes of each chunk are embedded, convolved with learned filters and max-pooled. Max pooling
discards how often the maximum occurs, so an extra feature tracks the fraction of filters that peak
in both of two interleaved halves of the chunk; this fraction is near 1 for repetitive text. A
hidden layer maps the features to a logit per chunk. The document's probability is the sigmoid of
the mean logit, weighted by chunk length.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.documents import doc_id, prepare_for_corpus, text_bytes
from quotemill.llm.training import Adam, Sample, sample_by_label

CHUNK = 256
WIDTH = 4
EMBEDDING = 8
FILTERS = 32
HIDDEN = 32
# Pads a chunk past the end of its text. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Number of positions per stripe. Alternating stripes form the two halves of a chunk.
_STRIPE = 16
_CHUNKS_PER_BLOCK = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 3
_LEARNING_RATE = 0.02


class Network(NamedTuple):
    """Model weights. The last two rows of `hidden` apply to a chunk's repetition and fill ratio."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks, lengths, bounds = split_into_chunks(texts)
        block_starts = range(0, len(chunks), _CHUNKS_PER_BLOCK)
        pooled = [
            pool_activations(self.respond(chunks[i : i + _CHUNKS_PER_BLOCK]))
            for i in block_starts
        ]
        *_, logits = self.judge(np.concatenate(pooled), lengths)
        weights = np.maximum(lengths, 1.0)
        return _sigmoid(
            arrays.group_sums(logits * weights, bounds)
            / arrays.group_sums(weights, bounds)
        )

    def respond(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by position, chunk and filter."""
        windows = sliding_window_view(chunks.T, WIDTH, axis=0)
        embedded = self.embedding.take(windows, axis=0).reshape(-1, WIDTH * EMBEDDING)
        return (embedded @ self.filters).reshape(CHUNK, len(chunks), FILTERS)

    def judge(self, pooled: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the dense layers and return each chunk's features, hidden activations and logit."""
        features = np.column_stack([pooled, lengths / CHUNK])
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return features, hidden, hidden @ self.output + self.output_bias


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> Network:
    """Fit a network to `labels` (`doc_id`, `quality`), where 1 is high quality and 0 is low.

    The training sample is limited to `sample_rows` whole texts and `sample_bytes` in total, but
    includes at least one text per label regardless of length. Null labels are ignored. Unless both
    classes are present, every text's score is the smoothed fraction of positive labels.
    """
    prepare_for_corpus(docs.sparkSession)
    binary_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") > 0).alias("label")
    )
    return fit_network(
        sample_by_label(docs, binary_labels, sample_rows, sample_bytes), steps, seed
    )


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1]. Null or empty text is scored as one blank chunk."""
    prepare_for_corpus(docs.sparkSession)
    return docs.select(doc_id(), _score_column(network).alias("score"))


def _score_column(network: Network) -> Column:
    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        parts = [
            network.probabilities(texts[rows]) for rows in arrays.slice_by_bytes(texts)
        ]
        return pa.array(np.concatenate(parts))

    return score_batch(text_bytes())


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded byte chunks, their unpadded lengths, and each text's chunk bounds."""
    data, offsets = arrays.flatten_binary(texts)
    bounds = arrays.lengths_to_bounds(np.maximum(-(-np.diff(offsets) // CHUNK), 1))
    text_idx = arrays.group_indices(bounds)
    starts = offsets[text_idx] + CHUNK * (np.arange(len(text_idx)) - bounds[text_idx])
    span = CHUNK + WIDTH - 1
    remaining_bytes = offsets[text_idx + 1] - starts
    chunks = sliding_window_view(np.pad(data, (0, span)), span)[starts]
    chunks[np.arange(span) >= remaining_bytes[:, None]] = _PAD_BYTE
    return chunks, np.minimum(remaining_bytes, CHUNK), bounds


def pool_activations(activations: np.ndarray) -> np.ndarray:
    """Max-pool each filter over each chunk and append a repetition feature."""
    stripes = activations.reshape(-1, 2, _STRIPE, *activations.shape[1:])
    even_max, odd_max = stripes.max(axis=0).max(axis=1)
    repetition = (
        np.count_nonzero(np.abs(even_max - odd_max) < 1e-4, axis=1) / FILTERS**0.5
    )
    return np.column_stack([np.maximum(even_max, odd_max), repetition])


def fit_network(sample: Sample, steps: int, seed: int) -> Network:
    """Train on class-balanced batches, then adjust the output bias to the corpus class prior.

    Each step estimates a text's mean logit from a few chunks sampled across the whole text.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if len(sample.labels) == 2:
        chunks, lengths, bounds = split_into_chunks(sample.texts)
        n_bytes = arrays.group_sums(lengths, bounds)
        labels = np.arange(_TEXTS_PER_STEP) % 2
        optimiser = Adam(network, _LEARNING_RATE, steps)
        for _ in range(steps):
            text_idx = rng.integers(sample.bounds[labels], sample.bounds[labels + 1])
            text_idx = text_idx.repeat(_CHUNKS_PER_TEXT)
            chunk_idx = (
                bounds[text_idx]
                + rng.integers(np.maximum(n_bytes[text_idx], 1)) // CHUNK
            )
            optimiser.descend(
                compute_gradients(
                    network, chunks[chunk_idx], lengths[chunk_idx], labels
                )
            )
    class_counts = dict(zip(sample.labels, sample.totals))
    network.output_bias[:] += math.log(
        (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    )
    return network


def init_network(rng: np.random.Generator) -> Network:
    """Initialise random weights with a zero output layer, so every text scores 0.5."""

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(
        embedding=sample_normal(0.3, 256, EMBEDDING),
        filters=sample_normal((WIDTH * EMBEDDING) ** -0.5, WIDTH * EMBEDDING, FILTERS),
        hidden=sample_normal(FILTERS**-0.5, FILTERS + 2, HIDDEN),
        hidden_bias=np.zeros(HIDDEN, np.float32),
        output=np.zeros(HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def compute_gradients(
    network: Network, chunks: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the mean log loss gradient. Each text needs the same number of consecutive chunks."""
    activations = network.respond(chunks)
    max_positions = activations.argmax(axis=0)
    features, hidden, logits = network.judge(pool_activations(activations), lengths)
    error = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels

    grad_logits = error.repeat(len(chunks) // len(labels)) / len(chunks)
    grad_hidden = np.outer(grad_logits, network.output) * (1 - hidden * hidden)
    grad_pooled = grad_hidden @ network.hidden[:FILTERS].T
    # Max pooling passes gradients only to the bytes at each filter's maximum activation.
    max_windows = sliding_window_view(chunks, WIDTH, axis=1)[
        np.arange(len(chunks))[:, None], max_positions
    ]
    embedded = network.embedding[max_windows].reshape(len(chunks), FILTERS, -1)
    grad_embedded = (grad_pooled[:, :, None] * network.filters.T).reshape(-1, EMBEDDING)
    return Network(
        embedding=np.column_stack(
            [np.bincount(max_windows.ravel(), grad, 256) for grad in grad_embedded.T]
        ),
        filters=np.einsum("cfe,cf->ef", embedded, grad_pooled),
        hidden=features.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
