"""Predict the probability that a poll returns a changed price.

The model is additive. Starting from the base change rate, each level in `_FEATURE_LEVELS` groups
the examples by its columns and adds each group's mean residual, shrunk toward 0 for small groups.
Groups not seen in training get no correction.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.prices import both_prices_known
from quotemill.functions.times import is_daytime, to_local_time, seconds_between
from quotemill.operators.rows import QUOTE_KEY, SERIES_KEY, first_per_key
from quotemill.operators.series import with_bounded_window
from quotemill.session import materialize

_FEATURE_LEVELS = (
    ["wait_class", "sunday", "local_hour", "changed_before"],
    ["instrument", "sunday", "daytime"],
)
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class ChangeModel:
    """The base change rate in the training data, and one correction table per feature level."""

    share: float
    corrections: tuple[DataFrame, ...] = ()

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the `probability` of a price change."""
        scored = examples.withColumn("probability", F.lit(self.share))
        for group_keys, corrections in zip(_FEATURE_LEVELS, self.corrections):
            corrected = F.col("probability") + F.coalesce("correction", F.lit(0.0))
            scored = (
                scored.join(corrections, group_keys, "left")
                .withColumn(
                    "probability",
                    F.greatest(F.least(corrected, F.lit(1.0)), F.lit(0.0)),
                )
                .drop("correction")
            )
        return scored

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean squared error of the model and the base-rate baseline."""
        label = F.col("changed").cast("double")
        return predictions.agg(
            F.count("*").alias("n_rows"),
            F.avg((label - F.col("probability")) ** 2).alias("model_error"),
            F.avg((label - self.share) ** 2).alias("baseline_error"),
        )


def build_change_examples(quotes: DataFrame) -> DataFrame:
    """Build one example per poll, with a `changed` label and features known before the poll."""
    price = F.struct("buy", "sell")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        prev_price = F.lag(price).over(window)
        elapsed_seconds = seconds_between(F.lag("ts").over(window), "ts")
        return {
            "changed": price != prev_price,
            "changed_before": F.coalesce(
                prev_price != F.lag(price, 2).over(window), F.lit(False)
            ),
            "wait_class": F.floor(F.log2(elapsed_seconds + 1)),
        }

    polls = first_per_key(quotes.where(both_prices_known()), QUOTE_KEY, ["seq"])
    return (
        with_bounded_window(polls, SERIES_KEY, ["ts"], build_lag_columns, before=2)
        .where(F.col("changed").isNotNull())
        .select(
            *QUOTE_KEY,
            "changed",
            "changed_before",
            "wait_class",
            (F.dayofweek(to_local_time()) == 1).alias("sunday"),
            F.hour(to_local_time()).alias("local_hour"),
            is_daytime().alias("daytime"),
        )
    )


def fit_change_model(examples: DataFrame) -> ChangeModel:
    """Fit each feature level in turn on the residuals of the previous levels."""
    label = F.col("changed").cast("double")
    model = ChangeModel(examples.agg(F.coalesce(F.avg(label), F.lit(0.5))).first()[0])
    correction = F.sum(label - F.col("probability")) / (F.count("*") + _PRIOR_EXAMPLES)
    for group_keys in _FEATURE_LEVELS:
        corrections = (
            model.predict(examples)
            .groupBy(*group_keys)
            .agg(correction.alias("correction"))
        )
        model = ChangeModel(model.share, (*model.corrections, materialize(corrections)))
    return model


def predict_price_change(
    quotes: DataFrame, train_before: date
) -> tuple[ChangeModel, DataFrame]:
    """Train on polls before `train_before`; return the model and its predictions for the rest."""
    examples = materialize(build_change_examples(quotes))
    is_training = F.col("ts") < train_before
    model = fit_change_model(examples.where(is_training))
    predictions = model.predict(examples.where(~is_training))
    return model, predictions.select(*QUOTE_KEY, "changed", "probability")
