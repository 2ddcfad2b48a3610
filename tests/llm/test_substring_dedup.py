import random

import numpy as np
import pyarrow as pa
import pytest

from syncline.llm import queries, substring_dedup
from syncline.llm.counters import decode_context
from syncline.llm.result_sql import SUBSTRING_DEDUP_SQL
from syncline.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)


@pytest.mark.parametrize(
    "settings",
    [
        {"window_words": 35},
        {"window_words": 6, "part_bytes": 20_000},
        {"window_words": 1, "part_bytes": 100_000},
        # The sketch is so narrow that nearly every window is a duplicate candidate.
        {
            "window_words": 6,
            "part_bytes": 60_000,
            "sketch_depth": 1,
            "counters_per_window": 0.01,
        },
        # A low fan-out forces the sketches to be merged over several levels.
        {"window_words": 6, "part_bytes": 20_000, "fan_out": 4},
    ],
)
def test_matches_brute_force(spark, settings):
    rng = random.Random(1)
    passage = random_text("shared", 60)
    texts = [random_text(seed, rng.randrange(90), vocabulary=5) for seed in range(40)]
    texts += [
        f"{random_text(seed, seed % 7)} {passage} {random_text(-seed, 9)}"
        for seed in range(100, 130)
    ]
    texts += [
        passage.replace(" ", " \n\t"),
        passage.upper(),
        "la " * 36,
        "lo " * 35,
        f"{random_text('self', 35)} x " * 2,
    ]
    rows = make_document_rows(texts) + edge_case_rows()

    retained_words = brute_force.remove_repeated_substrings(
        [text for _, text, _ in rows], settings["window_words"]
    )
    word_counts = [len(brute_force.words(text)) for _, text, _ in rows]
    expected = [
        (row[0], row[2], total, total - len(words), *words)
        for row, total, words in zip(rows, word_counts, retained_words)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), **settings
    ).collect()
    actual = [
        (
            row.doc_id,
            row.source,
            row.n_words,
            row.n_removed,
            *brute_force.words(row.text),
        )
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_preserves_whitespace_in_retained_text(spark):
    rows = make_document_rows([" Title\n\na b\tc\nThe  end\n", "a b c", None, "b c"])
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window_words=3
    ).select("doc_id", "text")
    assert dict(result.collect()) == {
        0: " Title\n\nThe  end\n",
        1: "",
        2: None,
        3: "b c",
    }


def test_heavily_duplicated_rows_do_not_skew_partitions(
    spark, either_join, monkeypatch
):
    def sort_with_size_check(partition):
        assert len(partition) < 100
        return partition.sort_by("text")

    monkeypatch.setattr(substring_dedup, "_in_order", sort_with_size_check)
    hot_rows = [
        (7, "\n a b c d", "a"),
        (7, "\n a b c d", "b"),
        (None, "e f", "a"),
        (None, None, None),
    ]
    docs = make_documents_df(
        spark, hot_rows * 500 + [(7, "x b c d y", "a"), (None, "e f g", "a")]
    )
    expected_hot_rows = [
        (7, "\n ", "a", 4, 4),
        (7, "\n ", "b", 4, 4),
        (None, "e f", "a", 2, 0),
        (None, None, None, 0, 0),
    ]
    expected = expected_hot_rows * 500 + [
        (7, "x y", "a", 5, 3),
        (None, "e f g", "a", 3, 0),
    ]
    assert to_multiset(
        remove_repeated_passages(docs, window_words=3, part_bytes=2_000)
    ) == to_multiset(expected)


def single_partition_table(texts):
    return pa.table({"text": texts, "part": np.zeros(len(texts), np.int32)})


def test_sketch_prunes_most_windows_and_emits_hot_window_once(spark):
    partition = single_partition_table(
        [random_text(seed, 1_034) for seed in range(20)]
        + [random_text("hot", 35)] * 5_000
    )
    steps = substring_dedup._Steps(
        window_words=35, n_parts=1, depth=2, width=12 * 20_000, fan_out=2
    )
    sketch = steps.sketch(partition)
    assert sum(sketch["size"].to_pylist()) <= steps.depth * 20_001
    candidates = steps.count_suspects(
        partition, steps.sketch_routes.add_up(spark.createDataFrame(sketch)).toArrow()
    )
    assert 1 <= sum(candidates["size"].drop_null().to_pylist()) < 200
    assert 5_000 <= decode_context(candidates).shape[1] < 5_200


@pytest.mark.parametrize(
    ("corpus_bytes", "levels", "bytes_per_window"),
    [(1e9, 1, 4), (1e12, 2, 7), (1e14, 3, 9)],
)
def test_messages_per_partition_stay_bounded_as_corpus_grows(
    corpus_bytes, levels, bytes_per_window
):
    steps = substring_dedup._Steps(
        35, int(corpus_bytes) // (6 << 20), 2, 2 * int(corpus_bytes), 1_024
    )
    sketch = steps.sketch(
        single_partition_table([random_text(seed, 10_034) for seed in range(80)])
    )
    assert steps.sketch_routes.levels == levels and len(sketch) <= 400
    assert sketch.nbytes < 800_000 * bytes_per_window


@pytest.mark.parametrize(("corpus_bytes", "levels"), [(5e10, 1), (1e14, 2)])
def test_wider_fan_out_reduces_merge_levels_with_small_size_overhead(
    corpus_bytes, levels
):
    partition = single_partition_table(
        [random_text(seed, 10_034) for seed in range(80)]
    )
    n_partitions = int(corpus_bytes) // (6 << 20)
    narrow, wide = (
        substring_dedup._Steps(35, n_partitions, 2, 2 * int(corpus_bytes), fan_out)
        for fan_out in (1_024, 8_192)
    )
    assert wide.sketch_routes.levels == levels < narrow.sketch_routes.levels
    assert wide.sketch(partition).nbytes < 1.4 * narrow.sketch(partition).nbytes


def test_multilevel_merge_shuffles_texts_once(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result = remove_repeated_passages(docs, part_bytes=100_000, fan_out=4)
    assert to_multiset(result.collect()) == to_multiset(remove_repeated_passages(docs))
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FlatMapCoGroupsInArrow") > 2 and plan.count("FileScan") == 1


def test_query_shuffles_texts_once(spark, sample_dir):
    result = queries.substring_dedup(spark, sample_dir)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_query_matches_sql(spark, sample_dir, sample_sql):
    expected = sample_sql(SUBSTRING_DEDUP_SQL)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert to_multiset(queries.substring_dedup(spark, sample_dir)) == to_multiset(
        expected
    )
