"""Predict the chargeback probability of completed operations."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import date_literal
from daybook.learning.examples import get_done_operations
from daybook.operators.settlement import with_charged_back
from daybook.session import run_concurrently
from daybook.sources.files import Folder
from daybook.sources.scratch import (
    lasting_tables,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

CATEGORICAL_COLUMNS = ("currency_code", "country", "transaction_type")

_FEATURES = [
    "transaction_type",
    "country",
    "time_of_day",
    "size_class",
    "relative_size",
]
# Feature hashing fixes the model size and needs no vocabulary of countries or transaction types.
_NUM_HASH_FEATURES = 2**12
# L2 regularization strength, in number of examples. Shrinks rare values toward the average.
_PRIOR_EXAMPLES = 3.0


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on type, country, time of day and amount relative to the currency average.

    Unless the training data has both classes, `classifier` is None and every risk is `base_rate`.
    """

    usual_sizes: DataFrame
    classifier: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    @temporary_tables()
    def train(cls, transactions: DataFrame, before: date) -> RiskModel:
        """Train on transactions before the cutoff date, ignoring any later chargebacks."""
        history = transactions.filter(F.col("transaction_dt") < date_literal(before))
        examples = with_charged_back(
            get_done_operations(history, *CATEGORICAL_COLUMNS), history
        )
        examples = materialize(examples.drop("operation_id"))
        with lasting_tables():
            mean_log_sizes = materialize(
                examples.groupBy("currency_code").agg(
                    F.avg("log_size").alias("usual_size")
                )
            )
        # Group identical examples into weighted rows so iteration cost does not grow with volume.
        weighted_examples = (
            _build_features(examples, mean_log_sizes)
            .groupBy(*_FEATURES, "charged_back")
            .count()
        )
        # A fitted classifier's session is serialized into tasks, and a session that has observed
        # metrics is not serializable, so fit in a separate session.
        weighted_examples, metrics = materialize_with_metrics(
            weighted_examples.sortWithinPartitions(weighted_examples.columns),
            transactions.sparkSession.newSession(),
            examples=F.sum("count"),
            positives=F.sum(F.when(F.col("charged_back"), F.col("count"))),
        )
        base_rate = (metrics["positives"] or 0) / (metrics["examples"] or 1)
        if base_rate in (0, 1):
            return cls(mean_log_sizes, None, base_rate)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_EXAMPLES / metrics["examples"],
            standardization=False,
            maxIter=30,
        )
        labelled = weighted_examples.withColumn(
            "label", F.col("charged_back").cast("double")
        )
        return cls(mean_log_sizes, estimator.fit(_hash_features(labelled)), base_rate)

    def score(self, operations: DataFrame) -> DataFrame:
        """Add a `risk` column to the output of `get_done_operations`, scoring rows independently."""
        if self.classifier is None:
            return operations.withColumn("risk", F.lit(self.base_rate))
        scored = self.classifier.transform(
            _hash_features(_build_features(operations, self.usual_sizes))
        )
        return scored.select(
            *operations.columns, vector_to_array("probability")[1].alias("risk")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. The summary is written last as a completion marker."""
        spark = self.usual_sizes.sparkSession
        write_tasks = [lambda: self.usual_sizes.write.parquet(f"{path}/usual_sizes")]
        if self.classifier is not None:
            write_tasks.append(lambda: self.classifier.save(f"{path}/classifier"))
        run_concurrently(spark, *write_tasks)
        Folder(spark, path).add_text(
            "summary.json", json.dumps({"base_rate": self.base_rate})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        folder = Folder(spark, path)
        base_rate = json.loads(folder.read_text("summary.json"))["base_rate"]
        has_classifier = "classifier" in folder.names()
        classifier = (
            LogisticRegressionModel.load(f"{path}/classifier")
            if has_classifier
            else None
        )
        return cls(spark.read.parquet(f"{path}/usual_sizes"), classifier, base_rate)


def score_since(
    model: RiskModel, transactions: DataFrame, first_day: date
) -> DataFrame:
    """Return `risk` and the actual outcome for operations first completed on or after `first_day`."""
    operations = get_done_operations(transactions, *CATEGORICAL_COLUMNS)
    recent = operations.filter(F.col("done_dt") >= date_literal(first_day))
    scored = model.score(with_charged_back(recent, transactions))
    return scored.select("operation_id", "done_dt", "charged_back", "risk")


def _build_features(operations: DataFrame, mean_log_sizes: DataFrame) -> DataFrame:
    # Natural log of the amount's ratio to the currency's geometric mean, rounded to the nearest 0.5.
    log_ratio = (
        F.round((F.col("log_size") - F.col("usual_size")) * 2).cast("double") / 2
    )
    clipped_log_ratio = F.greatest(
        F.least(F.zeroifnull(log_ratio), F.lit(4)), F.lit(-4)
    )
    return operations.join(mean_log_sizes, "currency_code", "left").withColumns(
        {
            "time_of_day": F.floor(F.hour("done_dt") / 3).cast("string"),
            "size_class": F.coalesce(F.floor(log_ratio).cast("string"), F.lit("none")),
            "relative_size": clipped_log_ratio,
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(df)
