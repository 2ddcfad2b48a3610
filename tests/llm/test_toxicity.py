"""All toxic terms in this module are synthetic test data."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from syncline.llm import kneser_ney, queries
from syncline.llm.kneser_ney import Terms
from syncline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def text_of(doc_id):
    """Generate a document's text. Every third one has an inflected toxic word or a toxic phrase of benign words."""
    rng = random.Random(doc_id)
    words = random_text(doc_id, 80, vocabulary=400).split()
    toxic_terms = (
        [f"Grumbo{rng.randrange(10_000)}!", "go", "away"] if doc_id % 2 else ["go away"]
    )
    for term in 3 * (toxic_terms if doc_id % 3 == 0 else ["go w1", "away"]):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Many near-duplicates of one toxic text must not cause its benign words to be scored as toxic.
    near_duplicates = [
        (5_000 + i, f"{text_of(0)} {random_text('copied', 300)} c{i}")
        for i in range(300)
    ]
    docs = make_documents_df(
        spark,
        make_document_rows(map(text_of, range(600)))
        + near_duplicates
        + edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    labels += [
        (None, 1),
        (1, None),
        (3, 0),
        (9_000, 1),
        (9_003, 0),
        (9_004, 0),
        (9_005, 0),
        (77_777, 1),
    ]
    return fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_classifies_unseen_texts(spark, model):
    rows = [(doc_id, text_of(doc_id), "a") for doc_id in range(1_000, 1_300)] + [
        (1, random_text("copied", 100), "a")
    ]
    assert to_multiset(
        drop_toxic(make_documents_df(spark, rows), model)
    ) == to_multiset(row for row in rows if row[0] % 3)


def test_edge_cases_score_low_and_trailing_toxic_terms_are_detected(spark, model):
    rows = [*edge_case_rows(), (1, random_text(1, 20_000) + " grumbo" * 2_000, "a")]
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(rows)
    assert all(
        0.5 < row.toxicity <= 1 if row.doc_id == 1 else 0 <= row.toxicity < 0.5
        for row in scored
    )


@pytest.mark.parametrize("labels", [[], [(doc_id, 0) for doc_id in range(30)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs = make_documents_df(spark, make_document_rows(map(text_of, range(30))))
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        ).count()
        == 30
    )


def test_terms_ignore_case_and_punctuation():
    terms = Terms.of(pa.array(["", "ÉLÉPHANT, | go-away", "!!", "éléphant go away"]))
    assert terms.text_no.tolist() == [1] * 4 + [3] * 4
    assert terms.pairs()[:4].tolist() == terms.pairs()[4:].tolist()


@pytest.mark.parametrize("label", kneser_ney.CLASSES)
def test_probabilities_sum_to_one_per_context(label):
    def make_table(**columns):
        return {name: np.array(values) for name, values in columns.items()}

    term_stats = {"trust": [0, 0.3, 1], "uses_0": [40, 30, 0], "uses_1": [12, 9, 8]}
    terms = make_table(
        contexts=[3, 2, 2], contexts_0=[3, 2, 0], contexts_1=[2, 1, 2], **term_stats
    )
    bigrams = make_table(
        previous=[0, 0, 1],
        term=[1, 2, 0],
        trust=[0, 0, 0.5],
        uses_0=[20, 0, 25],
        uses_1=[5, 6, 7],
    )
    continuation, backoff, bigram_probs = map(
        np.exp, kneser_ney._log_probabilities(terms, bigrams, label, 0.25, 9)
    )
    probabilities = np.outer(backoff, continuation)
    probabilities[bigrams["previous"], bigrams["term"]] = bigram_probs[:-1]
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_log_likelihood_ratios_match_brute_force_with_all_recurring_bigrams(spark):
    examples = [(text_of(doc_id), int(doc_id % 3 == 0)) for doc_id in range(45)] + [
        ("", 1)
    ]
    texts = [*map(text_of, range(40, 50)), "", "never seen before", "away"]
    class_models = kneser_ney.fit_class_models(
        spark.createDataFrame(examples, "text string, label int")
    )
    expected = brute_force.log_likelihood_ratios(examples, texts)
    assert (
        class_models.log_ratios(pa.array(texts))[0].tolist()
        == pytest.approx(expected, abs=1e-4)
        and max(expected) > 5
    )


def test_large_bigram_table_is_not_truncated(spark):
    text = random_text("many pairs", 250_000, vocabulary=9_000)
    class_models = kneser_ney.fit_class_models(
        spark.createDataFrame([(text, 0), (text, 1)], "text string, label int")
    )
    assert (
        len(class_models.pairs)
        == len(set(brute_force.sliding_windows(["start", *text.split()], 2)))
        > 240_000
    )


def test_held_out_accuracy_on_sample(spark, data_root):
    labels = dict(
        duckdb.sql(
            f"SELECT doc_id, toxic FROM '{data_root}/sf0.1/labels.parquet'"
        ).fetchall()
    )
    rows = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .collect()
    )
    confusion = to_multiset(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 99 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    scores = queries.toxicity_scores(spark, sample_dir)
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").join(scores, "doc_id")
    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scores
    )
