"""A linear-chain conditional random field (CRF) that labels each word with a language.

A word's emission score for a language is the sum of its feature weights. The features are its
prefixes, suffixes, byte n-grams and lexicon membership. Transition weights score each pair of
adjacent labels. Labels are only available per document, so training sequences concatenate runs of
words from different languages, producing synthetic code-switched text with word-level labels.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from quotemill.llm import arrays
from quotemill.llm.training import Adam, Sample

FEATURE_BITS = 17
AFFIX_LENGTHS, NGRAM_LENGTHS = (1, 2, 4), (2, 3)
# Minimum number of occurrences in the sample for a word to enter a language's lexicon.
LEXICON_COUNT = 3
# Long sequences are split into blocks of this many words, and inference is vectorised across blocks.
BLOCK_WORDS = 256
_TRAINING_CHAINS = 64
_TRAINING_WORDS = 32
_SWITCH_RATE = 0.05
_LEARNING_RATE = 0.1
_PREFIX = 0x10
_SUFFIX = 0x20
_NGRAM = 0x30
_LEXICON = 0x40


class LanguageModel(NamedTuple):
    """CRF parameters. `lexicon` maps each word hash to a hash of the languages that contain it."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pd.Series

    def posteriors(self, words: arrays.Words) -> np.ndarray:
        """Return the posterior probability of each language (rows) for each word (columns)."""
        codes, word_hashes = pd.factorize(words.names())
        word_indices = np.empty(len(word_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        scores = self.scores(
            *self.features(words, word_indices, word_hashes), len(word_hashes)
        )
        return chain_marginals(
            scores.take(codes, axis=1), self.transitions, words.bounds
        )

    def features(
        self, words: arrays.Words, word_indices: np.ndarray, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extract hashed features as parallel arrays: position in `word_indices`, and weight index."""
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        lengths = ends - starts
        windows = arrays.uint64_windows(words.data)
        word_ids = np.arange(len(word_indices))
        membership = self.lexicon.reindex(word_hashes, fill_value=0).to_numpy(np.uint64)
        groups = [(_LEXICON, word_ids, membership)]
        for n in AFFIX_LENGTHS:
            affix_lengths = np.minimum(lengths, n)
            mask = ((1 << 8 * affix_lengths) - 1).astype(np.uint64)
            groups.append((_PREFIX + n, word_ids, windows[starts] & mask))
            groups.append((_SUFFIX + n, word_ids, windows[ends - affix_lengths] & mask))
        for n in NGRAM_LENGTHS:
            counts = np.maximum(lengths - n + 1, 0)
            ngrams = windows[arrays.concat_ranges(starts, counts)] & (1 << 8 * n) - 1
            groups.append((_NGRAM + n, word_ids.repeat(counts), ngrams))
        values = np.concatenate(
            [value ^ np.uint64(kind << 32) for kind, _, value in groups]
        )
        feature_ids = (values * arrays.GOLDEN_GAMMA >> 64 - FEATURE_BITS).view(np.int64)
        return np.concatenate([ids for _, ids, _ in groups]), feature_ids

    def scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        sums = [
            np.bincount(word_ids, row.take(feature_ids), n_words)
            for row in self.weights
        ]
        return np.array(sums, np.float32)


def split(texts: pa.Array) -> arrays.Words:
    """Split texts into words on ASCII whitespace and punctuation, lowercasing ASCII letters."""
    return arrays.split_words(texts, arrays.FOLD_CASE_AND_PUNCTUATION)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for a batch of sequences."""
    emissions = np.exp(scores - scores.max(axis=0))
    transition_matrix = np.exp(transitions)
    step_indices = _indices_by_step(bounds)
    step_emissions = [emissions.take(indices, axis=1) for indices in step_indices]

    alphas = []
    for emission in step_emissions:
        belief = (
            emission * (transition_matrix.T @ alphas[-1][:, : emission.shape[1]])
            if alphas
            else emission
        )
        alphas.append(belief / belief.sum(axis=0))

    marginals = np.empty_like(emissions)
    pair_weights = np.zeros_like(transition_matrix)
    message = emissions[:, :0]
    for indices, emission, alpha in zip(
        step_indices[::-1], step_emissions[::-1], alphas[::-1]
    ):
        n_active = message.shape[1]
        beta = np.ones_like(alpha)
        beta[:, :n_active] = transition_matrix @ message
        alpha = alpha / (alpha * beta).sum(axis=0)
        marginals[:, indices] = alpha * beta
        pair_weights += alpha[:, :n_active] @ message.T
        message = emission * beta
        message /= message.sum(axis=0)
    return marginals, pair_weights * transition_matrix


def chain_marginals(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute the `forward_backward` marginals blockwise, so long sequences need fewer iterations.

    Each block is first reduced to a transfer matrix from its first label to its last. These
    matrices propagate the forward and backward messages along the sequence. Once the messages are
    added to the scores of each block's first and last words, the blocks are independent.
    """
    positions = np.arange(scores.shape[1]) - bounds[arrays.group_indices(bounds)]
    block_bounds = np.append(
        np.flatnonzero(positions % BLOCK_WORDS == 0), len(positions)
    )
    transition_matrix = np.exp(transitions)
    transfer = _compute_transfer_matrices(
        np.exp(scores - scores.max(axis=0)), transition_matrix, block_bounds
    )

    # The first block of a sequence has no preceding label, so its forward message is uniform.
    forward, backward = np.ones((2, len(transfer), len(transition_matrix)))
    later_blocks = _indices_by_step(np.searchsorted(block_bounds, bounds))[1:]
    for block in later_blocks:
        message = (
            np.einsum("bi,bij->bj", forward[block - 1], transfer[block - 1])
            @ transition_matrix
        )
        forward[block] = message / message.max(axis=1, keepdims=True)
    for block in reversed(later_blocks):
        message = (
            np.einsum("bij,bj->bi", transfer[block], backward[block])
            @ transition_matrix.T
        )
        backward[block - 1] = message / message.max(axis=1, keepdims=True)

    scores = scores.copy()
    scores[:, block_bounds[:-1]] += np.log(forward).T
    scores[:, block_bounds[1:] - 1] += np.log(backward).T
    return forward_backward(scores, transitions, block_bounds)[0]


def _compute_transfer_matrices(
    emissions: np.ndarray, transition_matrix: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each block's total path weight per (first label, last label), up to a scale factor."""
    first_step, *later_steps = _indices_by_step(bounds)
    paths = (
        np.eye(len(transition_matrix), dtype=emissions.dtype)[:, :, None]
        * emissions[:, first_step]
    )
    for indices in later_steps:
        extended = (transition_matrix.T @ paths[:, :, : len(indices)]) * emissions.take(
            indices, axis=1
        )
        paths[:, :, : len(indices)] = extended / extended.sum(axis=(0, 1))
    return paths.transpose(2, 0, 1)[np.argsort(first_step)]


def _indices_by_step(bounds: np.ndarray) -> list[np.ndarray]:
    """For each time step t, return the index of element t in every sequence that is long enough."""
    lengths = np.diff(bounds)
    # Sort by descending length so that the sequences active at any step form a prefix.
    starts = bounds[np.argsort(-lengths, kind="stable")]
    return [
        starts[: np.count_nonzero(lengths > t)] + t
        for t in range(lengths.max(initial=0))
    ]


def fit_crf(sample: Sample, steps: int, seed: int) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic sequences, skipping languages with no words."""
    words = split(sample.texts)
    word_hashes = words.names()
    word_bounds = words.bounds[sample.bounds]
    language_ids = np.flatnonzero(np.diff(word_bounds))
    starts = word_bounds[language_ids]
    counts = np.diff(word_bounds)[language_ids]
    model = LanguageModel(
        [sample.labels[i] for i in language_ids],
        np.zeros((len(language_ids), 1 << FEATURE_BITS), np.float32),
        np.zeros((len(language_ids), len(language_ids)), np.float32),
        _build_lexicon(
            [word_hashes[start : start + n] for start, n in zip(starts, counts)]
        ),
    )
    if len(language_ids) < 2:
        return model

    rng = np.random.default_rng(seed)
    optimiser = Adam([model.weights, model.transitions], _LEARNING_RATE, steps)
    positions = np.arange(_TRAINING_CHAINS * _TRAINING_WORDS)
    sequence_bounds = np.arange(0, len(positions) + 1, _TRAINING_WORDS)
    successors = positions[positions % _TRAINING_WORDS > 0]
    for _ in range(steps):
        is_run_start = (rng.random(len(positions)) < _SWITCH_RATE) | (
            positions % _TRAINING_WORDS == 0
        )
        run_ids = np.cumsum(is_run_start) - 1
        labels = rng.integers(len(language_ids), size=run_ids[-1] + 1)[run_ids]
        offsets = rng.integers(1 << 40, size=run_ids[-1] + 1)[run_ids]
        word_indices = starts[labels] + (offsets + positions) % counts[labels]

        word_ids, feature_ids = model.features(
            words, word_indices, word_hashes[word_indices]
        )
        scores = model.scores(word_ids, feature_ids, len(word_indices))
        score_grad, transition_grad = forward_backward(
            scores, model.transitions, sequence_bounds
        )
        score_grad[labels, positions] -= 1
        np.subtract.at(transition_grad, (labels[successors - 1], labels[successors]), 1)
        weight_grad = [
            np.bincount(feature_ids, row[word_ids], 1 << FEATURE_BITS)
            for row in score_grad
        ]
        optimiser.descend([np.array(weight_grad, np.float32), transition_grad])
    return model


def _build_lexicon(hashes_by_language: list[np.ndarray]) -> pd.Series:
    lexicons = [np.zeros(0, np.uint64)]
    for word_hashes in hashes_by_language:
        distinct, counts = np.unique(word_hashes, return_counts=True)
        lexicons.append(distinct[counts >= LEXICON_COUNT])
    language_hashes = arrays.mix64(np.arange(len(lexicons), dtype=np.uint64)).repeat(
        [len(x) for x in lexicons]
    )
    word_hashes, membership = arrays.sum_by_key(
        np.concatenate(lexicons), language_hashes
    )
    return pd.Series(membership, word_hashes)
