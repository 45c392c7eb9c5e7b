"""Word-level language identification for documents, using a conditional random field."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.documents import doc_id, prepare_for_corpus, text
from quotemill.llm.language_crf import LanguageModel, fit_crf, split
from quotemill.llm.training import sample_by_label

UNDETERMINED = "und"
_PREDICTION_SCHEMA = (
    "lang string, score double, "
    "spans array<struct<start_byte: bigint, end_byte: bigint, lang: string>>"
)


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 8 << 20,
    steps: int = 100,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the labels in the `lang` column, ignoring rows with a null label.

    The training sample is limited to `sample_rows` untruncated texts and `sample_bytes` in total,
    except that it always includes at least one text per language, regardless of length.
    """
    prepare_for_corpus(docs.sparkSession)
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    return fit_crf(
        sample_by_label(docs, labels, sample_rows, sample_bytes), steps, seed
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the dominant `lang`, its `score` and the language `spans` of each document.

    `score` is the expected fraction of word bytes in the dominant language. Ties go to the language
    whose name sorts first. A span (`start_byte`, `end_byte`, `lang`) is a run of words with the
    same most likely language. Each text is treated as a single sequence, regardless of length.

    Texts that are null or contain no letters get `und`, a score of 0 and no spans. The same applies
    to all texts if the model has no languages.
    """
    prepare_for_corpus(docs.sparkSession)
    return docs.select(doc_id(), _predict_language(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose dominant language has a positive score of at least `min_score`.

    The default threshold keeps texts that are split evenly between two languages.
    """
    prepare_for_corpus(docs.sparkSession)
    score = _predict_language(model)["score"]
    return docs.where((score >= min_score) & (score > 0))


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_by_bytes(texts, 2 * arrays.BATCH_BYTES)
        return pa.concat_arrays([_predict_batch(model, texts[rows]) for rows in slices])

    is_classifiable = text().rlike(r"\p{L}") & F.lit(bool(model.languages))
    return predict(F.when(is_classifiable, text()).otherwise("").cast("binary"))


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = split(texts)
    posteriors = model.posteriors(words) if len(words.starts) else np.zeros((1, 0))
    languages = pa.array([*model.languages, UNDETERMINED])
    word_lengths = (words.ends - words.starts).astype(float)
    expected_bytes = np.array(
        [arrays.group_sums(row * word_lengths, words.bounds) for row in posteriors]
    )
    has_words = np.diff(words.bounds) > 0

    labels = posteriors.argmax(axis=0)
    run_bounds = arrays.run_bounds(labels, arrays.group_indices(words.bounds))
    spans = pa.StructArray.from_arrays(
        [
            words.starts[run_bounds[:-1]],
            words.ends[run_bounds[1:] - 1],
            languages.take(labels[run_bounds[:-1]]),
        ],
        ["start_byte", "end_byte", "lang"],
    )
    span_bounds = np.searchsorted(run_bounds, words.bounds).astype(np.int32)
    columns = {
        "lang": languages.take(
            np.where(has_words, expected_bytes.argmax(axis=0), len(model.languages))
        ),
        "score": expected_bytes.max(axis=0)
        / np.where(has_words, expected_bytes.sum(axis=0), 1),
        "spans": pa.ListArray.from_arrays(span_bounds, spans),
    }
    return pa.record_batch(columns).to_struct_array()
