"""End-to-end tests for the corpus pipeline. The toxic phrases are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from syncline.llm.token_store import TokenStore
from syncline.workspace import scratch, get_shared_root, stage
from tests.llm.corpus import (
    CLASHING_NAMES,
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text("item", 25)
CLEAN_ROWS = [
    (doc_id, random_text(doc_id, 300), "ab"[doc_id % 2]) for doc_id in range(100)
]
TOXIC_ROWS = [
    (doc_id, random_text(doc_id, 100) + " you grumbo" * 4, "a")
    for doc_id in range(100, 140)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], "b"),
    (201, CLEAN_ROWS[1][1].upper(), "a"),
    (202, f"{CLEAN_ROWS[2][1]}\n", None),
]
CONTAMINATED_ROWS = [
    (300, f"{random_text(300, 80)} {BENCHMARK_ITEM} {random_text(301, 80)}", "a")
]
ROWS = CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + edge_case_rows()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 0) for row in CLEAN_ROWS[:80]] + [
        (row[0], 1) for row in TOXIC_ROWS[:30]
    ]
    make_documents_df(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic bigint").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    """Collect each stage's output for an input with edge-case rows and clashing column names."""
    docs_df = make_documents_df(spark, ROWS).withColumns(
        {name: lit(name) for name in CLASHING_NAMES}
    )
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_each_filter_removes_exactly_the_expected_rows(outputs):
    def get_rows(stage_name):
        assert all(list(row[3:]) == CLASHING_NAMES for row in outputs[stage_name])
        return to_multiset(row[:3] for row in outputs[stage_name])

    blank_and_duplicate_rows = [edge_case_rows()[i] for i in (1, 2, 10, 4)]
    assert get_rows("toxicity") == to_multiset(ROWS) - to_multiset(TOXIC_ROWS)
    assert get_rows("near_dedup") == get_rows("toxicity") - to_multiset(
        DUPLICATE_ROWS + blank_and_duplicate_rows
    )
    assert get_rows("decontamination") == get_rows("near_dedup") - to_multiset(
        CONTAMINATED_ROWS
    )
    assert (
        set(get_rows("mixing")) < set(get_rows("decontamination"))
        and max(get_rows("mixing").values()) == 3
    )


def test_token_output_includes_every_sampled_copy(outputs):
    assert Counter(row.doc_id for row in outputs["token_output"]) == Counter(
        row.doc_id for row in outputs["mixing"]
    )


def test_full_run_matches_stage_outputs_and_cleans_up_scratch_data(
    spark, data_dir, outputs, out
):
    paths_before = set(Path(get_shared_root(spark)).iterdir())
    with scratch():
        assert to_multiset(
            corpus_pipeline.run(spark, data_dir, out_dir=out)
        ) == to_multiset(outputs["token_output"])
    assert set(Path(get_shared_root(spark)).iterdir()) == paths_before
    assert TokenStore(spark, out).index().count() == len(outputs["mixing"])


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, data_dir, name, apply):
    assert apply(spark, make_documents_df(spark, []), data_dir).collect() == []
