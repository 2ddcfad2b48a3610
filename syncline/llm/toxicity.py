"""Toxicity scoring based on a text's likelihood ratio under toxic and non-toxic language models."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, posexplode, xxhash64

from syncline.llm.batches import release_memory, mix64, slice_by_bytes, small_batches
from syncline.llm.columns import sanitized_text
from syncline.llm.kneser_ney import (
    CLASSES,
    TERM_SLICE_BYTES,
    ClassModels,
    Terms,
    fit_class_models,
)
from syncline.operators.joins import union_all
from syncline.workspace import scratch, stage

# Smoothing term added to every length, so that one ambiguous word does not dominate a very short text's score.
_LENGTH_PRIOR = 100
_DEDUP_SKETCHES = 4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models, with a logistic calibration from their log-likelihood ratio to a probability."""

    models: ClassModels
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, text: Column) -> Column:
        """Return the per-term log-likelihood ratio (toxic vs. non-toxic) of a non-null text."""
        models = self.models

        @arrow_udf("double")
        def log_likelihood_ratio(texts: pa.Array) -> pa.Array:
            release_memory()
            scored = (
                models.log_ratios(texts[rows])
                for rows in slice_by_bytes(texts, TERM_SLICE_BYTES)
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            ratios / (lengths + _LENGTH_PRIOR)
                            for ratios, lengths in scored
                        ),
                    ]
                )
            )

        return log_likelihood_ratio.asNondeterministic()(text)

    def probability(self, text: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * self.evidence(text) + self.intercept)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_docs_per_class: int = 10_000
) -> ToxicityModel:
    """Fit a toxicity model on the texts in ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_docs_per_class`` labelled ids per class are sampled by hash, and their full texts are used.
    Exact and near duplicates count once; otherwise all of their words would appear discriminative.
    The sample size is the only limit on the model size.

    Null ids and null labels are ignored, and an id with both labels is treated as toxic. If an id has
    several texts, the one that sorts last is used. Without examples of both classes, the model has no
    discriminative features and gives every text the same score.
    """
    with scratch(), small_batches(docs.sparkSession):
        examples = stage(
            _deduplicate_sample(
                stage(_labelled_sample(docs, labels, max_docs_per_class))
            )
        )
        model = ToxicityModel(fit_class_models(examples))
        scored = examples.select(
            model.evidence(col("text")).alias("evidence"), "label"
        ).toArrow()
    scored = scored.sort_by([("evidence", "ascending"), ("label", "ascending")])
    slope, intercept = _calibrate(
        scored["evidence"].to_numpy(), scored["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Null texts and texts without words get the baseline (zero-evidence) score. Texts are never truncated.
    Each row is scored on its text alone, so ids and duplicate rows do not matter. Empty input gives empty
    output. Other columns pass through, and an existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", model.probability(sanitized_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    return docs.filter(model.probability(sanitized_text()) < threshold)


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int
) -> DataFrame:
    valid_labels = labels.filter(col("toxic").cast("int").isin(*CLASSES)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = stage(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("label")
        )
    )
    ids_by_class = (
        doc_labels.filter(col("label") == label).orderBy(xxhash64("doc_id"), "doc_id")
        for label in CLASSES
    )
    sampled_ids = union_all(*(ids.limit(max_docs_per_class) for ids in ids_by_class))
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max(sanitized_text()).alias("text"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near duplicates: examples that share a MinHash band with a lower ``doc_id`` of the same class."""

    @arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        signatures = (
            row
            for rows in slice_by_bytes(texts, TERM_SLICE_BYTES)
            for row in _min_hashes(texts[rows])
        )
        return pa.array(signatures, pa.list_(pa.int64()))

    bands = sample.select(
        "doc_id", "label", posexplode(min_hashes("text")).alias("sketch", "value")
    )
    first_per_bucket = bands.groupBy("label", "sketch", "value").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        first_per_bucket.groupBy("doc_id")
        .count()
        .filter(col("count") == _DEDUP_SKETCHES)
    )
    return sample.join(broadcast(canonical_ids), "doc_id", "left_semi")


def _min_hashes(texts: pa.Array) -> np.ndarray:
    """Return the MinHash LSH bands of each text.

    Each band combines two min-hashes of term bigrams, so a match is likely only if texts share most bigrams.
    """
    terms = Terms.of(texts)
    min_hashes = np.full(
        (2 * _DEDUP_SKETCHES, len(texts)), np.iinfo(np.uint64).max, np.uint64
    )
    hashes = terms.pairs()
    for row in min_hashes:
        hashes = mix64(hashes)
        np.minimum.at(row, terms.text_no, hashes)
    return (min_hashes[::2] ^ mix64(min_hashes[1::2])).T.astype(np.int64)


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept, with a small L2 penalty so that separable data converges."""
    # Add one non-toxic example with zero evidence, so that an uninformative model scores below 0.5.
    evidence = np.append(evidence, 0.0)
    labels = np.append(labels, 0)
    scale = max(evidence.std(), 1e-6)
    features = np.column_stack([evidence / scale, np.ones(len(labels))])
    penalty = np.diag([0.01, 0.01])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (predicted * (1 - predicted))) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - penalty @ weights
        )
        weights += step / max(1.0, np.abs(step).max() / 2)
    return float(weights[0] / scale), float(weights[1])
