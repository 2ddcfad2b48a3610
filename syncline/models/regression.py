"""Logistic regression helpers shared by the contact link and refusal models."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from syncline.sources.folders import ScratchFolder
from syncline.workspace import cache, new_scratch_path

PROBABILITY_DIGITS = 6

_EXAMPLES_PER_TASK = 200_000


def fit_regression(
    examples: DataFrame, prior_strength: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on distinct ``features`` with a boolean ``label``, weighted by ``count``.

    Regularization carries the weight of ``prior_strength`` observations, so it limits overfitting on small
    datasets and diminishes on large ones. Each iteration is a Spark job, so the examples use only as many
    partitions as needed. They are sorted to make the summation order reproducible across runs.
    """
    examples = cache(examples.select("features", col("label").cast("double"), "count"))
    num_examples, total_weight = examples.agg(count("*"), F.sum("count")).first()
    feature_hash = xxhash64("features")
    repartitioned = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK), feature_hash
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=prior_strength / total_weight,
        standardization=False,
        maxIter=30,
    )
    model = estimator.fit(
        repartitioned.sortWithinPartitions(feature_hash, "label", "count")
    )
    return _strip_training_summary(examples.sparkSession, model)


def probability() -> Column:
    """Return the positive-class probability from a model's output, rounded to remove floating-point noise."""
    return F.round(vector_to_array(col("probability"))[1], PROBABILITY_DIGITS)


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which Spark 4.1 cannot serialize to tasks once it has observed a write.
    """
    folder = ScratchFolder(spark, new_scratch_path(spark, "model"))
    try:
        model.save(f"{folder.path}/model")
        return LogisticRegressionModel.load(f"{folder.path}/model")
    finally:
        folder.remove()
