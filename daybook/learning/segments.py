"""Behavioural segmentation of payers using k-means clustering."""

from __future__ import annotations

from functools import partial
from math import ceil, isclose, sqrt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.payments import day, is_real_payment
from daybook.session import run_concurrently
from daybook.sources.scratch import materialize_with_metrics

_PAYER = "account_number_from"
_BEHAVIOUR_FEATURES = ("operations", "payees", "active_days", "transfer_share")
_KMEANS_RUNS = 3


def payer_behaviour(transactions: DataFrame) -> DataFrame:
    """Compute each payer's distinct operation, payee and active day counts, and transfer share."""
    transaction_type = F.col("transaction_type")
    transfer_count = F.count_if(
        transaction_type.startswith("sbp_") | transaction_type.startswith("transfer_")
    )
    return (
        transactions.filter(is_real_payment() & all_not_null("transaction_dt"))
        .groupBy(_PAYER)
        .agg(
            F.count_distinct("operation_id").alias("operations"),
            F.count_distinct("account_number_to").alias("payees"),
            F.count_distinct(day()).alias("active_days"),
            (transfer_count / F.count("*")).alias("transfer_share"),
        )
    )


def segment_payers(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each payer's behavioural features and k-means `segment`.

    Counts are log-transformed so that a few very large payers do not form their own clusters. All
    four features are standardised to give them equal weight.
    """
    features = {
        name: F.col(name) if name == "transfer_share" else F.log(name)
        for name in _BEHAVIOUR_FEATURES
    }
    stat_exprs = {name: _mean_and_stddev(feature) for name, feature in features.items()}
    payers, metrics = materialize_with_metrics(
        payer_behaviour(transactions), payers=F.count("*"), **stat_exprs
    )
    if not any(metrics[name][1] for name in features):
        return payers.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(
        F.array(*(_standardise(features[name], *metrics[name]) for name in features))
    )
    features_df = payers.withColumn("features", feature_vector)
    # Initial centroids are sampled by position, so partitioning and row order must be deterministic.
    # This gives 5 partitions for ten thousand payers and about 1600 for a billion.
    num_partitions = ceil(sqrt(metrics["payers"]) / 20)
    partitioned_df = features_df.repartition(
        num_partitions, _PAYER
    ).sortWithinPartitions(_PAYER)
    return (
        _fit_best_kmeans(partitioned_df, num_segments)
        .transform(features_df)
        .drop("features")
    )


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost fit across several seeds, as k-means can hit a poor local optimum."""
    make_kmeans = partial(
        KMeans, k=num_segments, predictionCol="segment", maxIter=100, tol=1e-3
    )
    fit_tasks = (
        partial(make_kmeans(seed=seed).fit, features_df) for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(features_df.sparkSession, *fit_tasks)
    costs = [model.summary.trainingCost for model in models]
    # Break near-ties by seed order so that floating-point noise does not affect the choice.
    return next(
        model
        for model, cost in zip(models, costs)
        if isclose(cost, min(costs), abs_tol=1e-6)
    )


def _mean_and_stddev(feature: Column) -> Column:
    """Return the mean and stddev, rounded because the last digits vary with task completion order."""
    return F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev else F.lit(0.0)
