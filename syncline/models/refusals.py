"""Predict which calls the record service will refuse, using only features available at request time."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    hour,
    least,
    lit,
    log,
    map_filter,
    map_keys,
    transform,
    when,
)

from syncline.functions.fields import empty_fields
from syncline.functions.json_values import as_variant_map, text_of, with_objects
from syncline.models.regression import PROBABILITY_DIGITS, fit_regression, probability
from syncline.operators.responses import (
    OK,
    REFUSED,
    with_outcome,
    with_requested_module,
)

_NUM_FEATURES = 2**15
_PRIOR_STRENGTH = 3.0


def build_call_features(calls: DataFrame) -> DataFrame:
    """Return ``call_no, called_at, is_refused, traits`` for calls that either succeeded or were refused.

    ``traits`` holds categorical features for the user, the request, the hour and the populated fields.
    They never use the response, its timing or the session id.
    """
    labelled_calls = with_outcome(calls).filter(col("outcome").isin(OK, REFUSED))
    requests = with_objects(
        with_requested_module(labelled_calls), command="command_json"
    )
    requests = with_objects(requests, element=text_of("command", "element"))

    def build_feature(name: str, *values: Column | str) -> Column:
        return concat_ws("|", lit(name), *values)

    populated_fields = map_filter(
        coalesce(as_variant_map("element"), empty_fields()),
        lambda _, value: text_of(value) != "",
    )
    features = concat(
        array(
            build_feature("topic", "topic"),
            build_feature("module", "module_name"),
            build_feature("action", "topic", "module_name"),
            build_feature("user", text_of("key", "userID")),
            build_feature("hour", hour("called_at")),
            build_feature("search", text_of("key", "nameOrIdFieldName")),
        ),
        transform(
            map_keys(populated_fields),
            lambda name: build_feature("field", "topic", name),
        ),
    )
    is_refused = col("outcome") == REFUSED
    return requests.select(
        "call_no", "called_at", is_refused.alias("is_refused"), features.alias("traits")
    )


def train_refusal_model(training_calls: DataFrame) -> PipelineModel:
    """Train a logistic regression on hashed features, aggregating identical examples into counts first.

    One synthetic, featureless call per class keeps the fit well defined for any training set.
    """
    feature_counts = training_calls.groupBy("traits", "is_refused").count()
    synthetic_calls = training_calls.sparkSession.range(0, 2, 1, 1).select(
        array(), col("id") == 0, lit(1)
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = hasher.transform(
        feature_counts.union(synthetic_calls)
    ).withColumnRenamed("is_refused", "label")
    return PipelineModel([hasher, fit_regression(examples, _PRIOR_STRENGTH)])


def score_calls(calls: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the refusal probability clipped to lie strictly between 0 and 1. Requires ``traits``."""
    epsilon = 10.0**-PROBABILITY_DIGITS
    risk = least(greatest(probability(), lit(epsilon)), lit(1 - epsilon))
    return model.transform(calls).select(*calls.columns, risk.alias("risk"))


def evaluate_log_loss(scored_calls: DataFrame, training_calls: DataFrame) -> DataFrame:
    """Return one row comparing the model's mean log loss with a baseline that predicts the training refusal rate."""
    training_count, refusal_rate = training_calls.agg(
        count("*"), avg(col("is_refused").cast("double"))
    ).first()

    def log_loss(risk: Column) -> Column:
        return avg(-log(when(col("is_refused"), risk).otherwise(1 - risk)))

    return scored_calls.agg(
        lit(training_count).alias("training_calls"),
        count("*").alias("scored_calls"),
        log_loss(col("risk")).alias("model_loss"),
        log_loss(lit(refusal_rate).cast("double")).alias("constant_loss"),
    )
