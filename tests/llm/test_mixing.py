import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from syncline.llm import queries
from syncline.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text


def make_corpus():
    sources = (
        ["hot"] * 3_000
        + ["big"] * 2_000
        + ["mid"] * 700
        + ["tiny"] * 5
        + ["😀", "Ａ"] * 400
        + [None] * 900
    )
    rows = [
        (doc_id, random_text(doc_id, 20 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [(8_000, "", "blank")] + edge_case_rows()


def cyclic_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    return sizes, brute_force.targets(sizes, weights, sizes.total(), 3)


def test_plan_computes_targets_and_copy_counts(spark, either_join):
    sizes, targets = cyclic_targets(make_corpus())
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["hot"] < sizes["hot"]
    rows = plan_mix(
        make_documents_df(spark, make_corpus()), cyclic_weights([1, 2, 3])
    ).collect()
    sampled_sizes = Counter()
    assert to_multiset(row[:3] for row in rows) == to_multiset(make_corpus())
    for row in rows:
        rate = targets[row.source] / max(sizes[row.source], 1)
        assert (row["size"], row.source_size) == (
            len(brute_force.words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(float(targets[row.source]))
        assert math.floor(rate) <= row.copies <= math.ceil(rate)
        sampled_sizes[row.source] += row["size"] * row.copies
    for source in ("hot", "big", "mid", "tiny", None):
        assert sampled_sizes[source] == pytest.approx(float(targets[source]), rel=0.1)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_corpus())
    weights = named_weights({"hot": 1, None: 2, "mid": 0}, others=0.5)
    expected = [
        row[:3]
        for row in plan_mix(docs_df, weights).collect()
        for _ in range(row.copies)
    ]
    assert (
        to_multiset(mix_sources(docs_df.repartition(7), weights))
        == to_multiset(expected)
        != to_multiset(mix_sources(docs_df, weights, seed=1))
    )
    assert all(source != "mid" for _, _, source in expected)


def test_plan_uses_custom_sizes_and_caps_targets_at_max_rate(spark):
    docs_df = make_documents_df(spark, [(1, "x", "a"), (2, "y", "b"), (None, "z", "b")])
    plan_df = plan_mix(
        docs_df,
        named_weights({}, others=1),
        size=col("doc_id") * 10,
        budget=1e6,
        max_rate=2,
    )
    expected = [(1, 10, 20.0, 2), (2, 20, 40.0, 2), (None, 0, 40.0, 2)]
    assert to_multiset(
        plan_df.select("doc_id", "size", "target", "copies")
    ) == to_multiset(expected)


def test_job_matches_brute_force_targets_on_sample(spark, sample_dir, sample_sql):
    rows = sample_sql("SELECT doc_id, text, source FROM documents ORDER BY doc_id")
    _, targets = cyclic_targets(rows)
    result = queries.source_mix(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.target for row in result] == pytest.approx(
        [float(targets[source]) for _, _, source in rows]
    )
    assert sum(row.taken for row in result) == pytest.approx(
        sum(row["size"] for row in result), rel=0.1
    )
