"""Cluster instruments by pricing behaviour, to set polling and alert rules per cluster."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import is_tradable_quote
from quotemill.functions.times import is_daytime
from quotemill.operators.rows import SERIES_KEY, TIME_ORDER
from quotemill.operators.series import with_previous
from quotemill.operators.statistics import exact_median
from quotemill.session import materialize

BEHAVIOUR_FEATURES = ("change_share", "night_share", "spread_pct")
_MAX_STARTS = 8
# Stop early once a fit leaves at most this fraction of the variance unexplained.
_MAX_UNEXPLAINED_VARIANCE = 0.4


def build_pricing_features(quotes: DataFrame, min_quotes: int = 20) -> DataFrame:
    """Compute each instrument's sell change rate, share of changes at night and median spread."""
    tradable = quotes.where(is_tradable_quote())
    changed = F.col("sell") != F.col("prev_sell")
    night_share = F.try_divide(F.count_if(changed & ~is_daytime()), F.count_if(changed))
    change_stats = (
        with_previous(tradable, SERIES_KEY, TIME_ORDER, "sell")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_quotes"),
            F.avg(changed.cast("double")).alias("change_share"),
            F.coalesce(night_share, F.lit(0.0)).alias("night_share"),
        )
        .where(F.col("n_quotes") >= min_quotes)
    )
    spreads = tradable.withColumn(
        "spread", 100 * (F.col("sell") - F.col("buy")) / F.col("sell")
    )
    median_spreads = exact_median(spreads, SERIES_KEY, "spread", "spread_pct")
    return change_stats.join(median_spreads, SERIES_KEY).select(
        *SERIES_KEY, *BEHAVIOUR_FEATURES
    )


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, max_unexplained: float = 0.5
) -> DataFrame:
    """Add each row's k-means `cluster`, after standardising features to mean 0 and variance 1.

    Poor initialisation can leave empty clusters or high unexplained variance, so the fit is retried
    with new seeds. Raises `ValueError` if no fit populates as many clusters as the data allows
    while leaving at most `max_unexplained` of the variance unexplained.
    """
    df = materialize(df)
    moments = [
        F.struct(F.avg(n), F.stddev_pop(n), F.min(n) < F.max(n)) for n in features
    ]
    n_rows, *feature_stats = df.agg(F.count("*"), *moments).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(features, feature_stats)
        if has_variance
    ]
    if not scaled:
        return df.withColumn("cluster", F.lit(0))
    points = df.withColumn("features", array_to_vector(F.array(*scaled)))
    n_expected_clusters = df.select(F.array(*scaled)).distinct().limit(k).count()
    total_sum_squares = n_rows * len(scaled)
    candidates = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        ).fit(points)
        unexplained = model.summary.trainingCost / total_sum_squares
        uses_all_clusters = (
            sum(map(bool, model.summary.clusterSizes)) == n_expected_clusters
        )
        if uses_all_clusters and unexplained <= max_unexplained:
            candidates.append((unexplained, seed, model))
            if unexplained <= _MAX_UNEXPLAINED_VARIANCE:
                break
    if not candidates:
        raise ValueError(
            f"no {k} clusters leave at most {max_unexplained:.0%} of the variance"
        )
    return min(candidates)[-1].transform(points).drop("features")


def cluster_instruments(quotes: DataFrame, k: int = 4) -> DataFrame:
    """Return each instrument's pricing features and zero-based `cluster` ID."""
    return with_clusters(build_pricing_features(quotes), BEHAVIOUR_FEATURES, k)
