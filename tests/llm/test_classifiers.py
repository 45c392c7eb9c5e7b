"""Test numerical correctness and held-out accuracy of the quality and language classifiers."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import quality_classifier, queries
from quotemill.llm.language_crf import chain_marginals, fit_crf, forward_backward, split
from quotemill.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from quotemill.llm.training import Sample, sample_by_label
from tests.builders import table
from tests.comparison import tuples
from tests.llm.corpus import SYLLABLES, as_bytes, documents, generate_text


def build_sample(texts_by_label: dict) -> Sample:
    sizes = [len(texts) for texts in texts_by_label.values()]
    texts = as_bytes(*(text for texts in texts_by_label.values() for text in texts))
    return Sample(list(texts_by_label), sizes, np.cumsum([0, *sizes]), texts)


def test_sample_respects_size_limits_and_includes_rare_labels():
    docs = documents(["x" * 10] * 1000)
    labels = table("doc_id bigint, label boolean", [(n, n < 30) for n in range(2000)])
    sample = sample_by_label(docs, labels, max_rows=40, max_bytes=10**6)
    assert (sample.totals, len(sample.texts)) == ([970, 30], 40)
    assert min(np.diff(sample.bounds)) >= 10
    assert len(sample_by_label(docs, labels, max_rows=40, max_bytes=205).texts) == 20


def test_sample_includes_every_label_regardless_of_frequency_or_text_length():
    docs = documents(["long" * 500] * 2 + ["x"] * 998)
    labels = table(
        "doc_id bigint, label int", [(n, min(n // 2, 4)) for n in range(1000)]
    )
    sample = sample_by_label(docs, labels, max_rows=5, max_bytes=50)
    assert (sample.labels, np.diff(sample.bounds).tolist()) == (
        [0, 1, 2, 3, 4],
        [1] * 5,
    )


def test_language_seen_only_in_large_documents_is_learned_and_passes_filter():
    rng = Random(4)
    rows = [(n, generate_text(rng, 50), "ka") for n in range(10)]
    rows += [(n, f"{generate_text(rng, 1000, 'el')} " * 200, "el") for n in (10, 11)]
    docs = table("doc_id bigint, text string, lang string", rows)
    model = train_language_model(docs, sample_bytes=1 << 20, steps=20)
    assert tuples(identify_languages(docs, model), "doc_id", "lang") == tuples(
        docs.drop("text")
    )
    assert filter_by_language_score(docs, model).count() == len(rows)


def test_network_scores_match_bytewise_reference():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in quality_classifier.init_network(rng)]
    network = quality_classifier.Network(
        *(rng.normal(0, 0.2, shape) for shape in shapes)
    )

    def compute_reference_score(data: bytes) -> float:
        log_odds, sizes = [], []
        for start in range(0, max(len(data), 1), 256):
            chunk = list(data[start : start + 259].ljust(259, b"\xff"))
            activations = [[], []]
            for pos in range(256):
                embedded = network.embedding[chunk[pos : pos + 4]].ravel()
                activations[pos // 16 % 2].append(embedded @ network.filters)
            even_max, odd_max = np.max(activations, axis=1)
            sizes.append(min(len(data) - start, 256))
            repetition_score = np.sum(abs(even_max - odd_max) < 1e-4) / 32**0.5
            features = [
                *np.maximum(even_max, odd_max),
                repetition_score,
                sizes[-1] / 256,
            ]
            hidden = np.tanh(features @ network.hidden + network.hidden_bias)
            log_odds.append(hidden @ network.output + network.output_bias[0])
        return 1 / (1 + np.exp(-np.average(log_odds, weights=np.maximum(sizes, 1))))

    texts = ["", "é", "x" * 256, "la " * 200, generate_text(Random(1), 150)]
    scores = tuples(quality_classifier.score_quality(documents(texts), network))
    assert [score for _, score in scores] == pytest.approx(
        [compute_reference_score(text.encode()) for text in texts]
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in quality_classifier.init_network(rng)]
    network = quality_classifier.Network(
        *(rng.normal(0, 0.2, shape) for shape in shapes)
    )
    chunks, lengths, _ = quality_classifier.split_into_chunks(
        as_bytes("fine", "b@d!!", "", "é" * 99)
    )
    labels = np.array([1, 0])

    def compute_loss(model: quality_classifier.Network) -> float:
        log_odds = model.judge(
            quality_classifier.pool_activations(model.respond(chunks)), lengths
        )[-1]
        return np.logaddexp(
            0, (1 - 2 * labels) * log_odds.reshape(2, 2).mean(axis=1)
        ).mean()

    gradients = quality_classifier.compute_gradients(network, chunks, lengths, labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3), name


def test_quality_scoring_does_not_truncate_long_texts():
    rng = Random(1)
    clean_texts = [generate_text(rng, 80) for _ in range(40)]
    noisy_texts = [text.replace(" ", "$$$ ") for text in clean_texts]
    network = quality_classifier.fit_network(
        build_sample({False: noisy_texts, True: clean_texts}), 40, 0
    )
    prefix = generate_text(rng, 2000)
    suffix = generate_text(rng, 9000)
    texts = as_bytes(prefix + suffix, prefix + suffix.replace(" ", "$$$ "))
    clean_score, noisy_score = network.probabilities(texts)
    assert noisy_score < 0.3 < 0.7 < clean_score


def test_quality_classifier_is_accurate_on_held_out_data(spark, medium_data):
    predictions_df = queries.quality_scores(spark, medium_data).where("held_out")
    predictions_df = predictions_df.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, true_positive_rate) = tuples(
        predictions_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.2 and true_positive_rate >= 0.95


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3))
    bounds = [0, 3, 4, 8]
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    for positions in map(np.arange, bounds, bounds[1:]):
        paths = [np.array(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[p, positions].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, np.array(bounds))
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_long_chain_marginals_match_single_forward_backward_pass():
    rng = np.random.default_rng(0)
    bounds = np.cumsum([0, 1000, 0, 1, 256, 257, 512, 3000])
    scores = rng.normal(0, 0.3, (3, bounds[-1]))
    transitions = 6 * np.eye(3) + rng.normal(size=(3, 3))
    expected = forward_backward(scores, transitions, bounds)[0]
    assert np.allclose(
        chain_marginals(scores, transitions, bounds), expected, atol=1e-12
    )


def test_language_prediction_matches_brute_force_enumeration():
    rng = Random(3)
    model = fit_crf(
        build_sample({lang: [generate_text(rng, 99, lang)] for lang in SYLLABLES}), 2, 0
    )
    words = ["kari", "το", "whing", "to", "st"]
    tokens = split(as_bytes(*words))
    scores = model.scores(*model.features(tokens, np.arange(5), tokens.names()), 5)
    lang_weights = np.zeros(3)
    for path in map(np.array, product(range(3), repeat=5)):
        weight = np.exp(
            scores[path, range(5)].sum() + model.transitions[path[:-1], path[1:]].sum()
        )
        np.add.at(lang_weights, path, [weight * len(word.encode()) for word in words])
    prediction = identify_languages(
        documents([", ".join(words).replace("k", "K")]), model
    ).first()
    assert prediction.lang == model.languages[lang_weights.argmax()]
    assert prediction.score == pytest.approx(
        lang_weights.max() / lang_weights.sum(), rel=1e-4
    )


def test_code_switched_text_is_labelled_word_by_word():
    rng = Random(2)
    examples = {
        lang: [generate_text(rng, 60, lang) for _ in range(10)] for lang in SYLLABLES
    }
    model = fit_crf(build_sample(examples), 20, 0)
    el_text = generate_text(rng, 300, "el")
    br_text = generate_text(rng, 20, "br")
    balanced_text = " ".join(
        generate_text(rng, n, lang) for n, lang in [(50, "ka"), (27, "el"), (45, "br")]
    )
    docs = documents([f"{el_text} {br_text}", balanced_text, "12 + 3 = 15 €", None])
    mixed, _, *undetermined = tuples(identify_languages(docs, model))
    switch_offset = len(el_text.encode())
    assert mixed[1:3] == ("el", pytest.approx(0.96, abs=0.02))
    assert [tuple(span.values()) for span in mixed[3]] == [
        (0, switch_offset, "el"),
        (switch_offset + 1, switch_offset + 1 + len(br_text), "br"),
    ]
    assert undetermined == [(2, "und", 0.0, []), (3, "und", 0.0, [])]
    assert tuples(filter_by_language_score(docs, model), "doc_id") == [(0,)]


def test_language_classifier_is_accurate_on_held_out_data(spark, medium_data):
    docs = queries.read_table(spark, medium_data)
    predictions_df = (
        queries.languages(spark, medium_data).where("held_out").join(docs, "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.98
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.languages])
def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path, query):
    overrides = {
        "documents": ("lang", F.lit("xx")),
        "labels": ("quality", 1 - F.col("quality")),
    }
    for name, (column, wrong_label) in overrides.items():
        corrupted_col = F.when(queries.held_out(5, 0), wrong_label).otherwise(
            F.col(column)
        )
        df = queries.read_table(spark, awkward_dir, name).withColumn(
            column, corrupted_col
        )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert tuples(query(spark, str(tmp_path))) == tuples(query(spark, awkward_dir))
