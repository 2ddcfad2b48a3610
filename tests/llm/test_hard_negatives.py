import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from syncline.llm import queries
from syncline.llm.hard_negatives import mine_hard_negatives
from syncline.llm.shared_lists import (
    NO_SCORE,
    LabelledVectors,
    TopKSearch,
    cluster_by_angle,
)
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_embeddings_df, invalid_vector_rows


def rows():
    """Return coarsely quantized vectors to force score ties, a third of them identical, plus edge cases."""
    rng = np.random.default_rng(1)
    vectors = np.where(
        np.arange(600)[:, None] % 3 == 0, 0.25, rng.integers(-3, 4, (600, 4)) / 4
    ).tolist()
    regular = [
        (vec_id - 50, vector, int(rng.integers(4)))
        for vec_id, vector in enumerate(vectors)
    ]
    rare_labels = [
        (1_000, [1.0] * 4, 77),
        (1_010, [1.0] * 4, 78),
        (1_011, [-1.0] * 4, 78),
    ]
    degenerate = [
        (1_020, [], 1),
        (1_030, [0.0] * 4, 2),
        (1_040, [0.7], 3),
        (1_040, [0.1, -0.001], 2),
    ]
    return [
        *regular,
        *regular[:2],
        *rare_labels,
        *degenerate,
        (None, [9.0] * 4, 1),
        (1_050, [9.0] * 4, None),
        *invalid_vector_rows(),
    ]


@pytest.mark.parametrize(
    ("settings", "layout"),
    [
        ({}, {"cluster_size": 4, "block_values": 100}),
        ({"negatives": 40, "percent": (0, 100), "scale": 10**8 + 1}, {}),
    ],
)
def test_matches_brute_force(spark, settings, layout):
    clashing_columns = {
        name: lit(name)
        for name in ("vector", "asks", "rank", "score", "id", "anchor_id")
    }
    embeddings_df = make_embeddings_df(spark, rows()).withColumns(clashing_columns)
    result_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 10 == 0, **settings, **layout
    )
    expected = to_multiset(
        brute_force.hard_negatives(rows(), lambda vec_id: vec_id % 10 == 0, **settings)
    )
    assert to_multiset(result_df) == expected and len(expected) > 500


@pytest.mark.parametrize("same_label", [True, False])
def test_top_k_search_terminates_early_with_full_recall_on_clustered_vectors(
    same_label,
):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(20, 16))[rng.integers(20, size=30_000)] + rng.normal(
        0, 0.1, (30_000, 16)
    )
    vectors = np.floor(30 * clustered * rng.uniform(0.5, 1.5, (30_000, 1)))
    candidates = LabelledVectors(
        np.arange(30_000), rng.integers(3, size=30_000), vectors
    )
    anchors = LabelledVectors(*(column[:200] for column in candidates))
    upper_bounds = np.tile([10**9, 12_000], (200, 1))
    search = TopKSearch(
        anchors,
        cluster_by_angle(anchors.vectors, 2),
        np.full((200, 2), 5_000),
        upper_bounds,
        4,
        same_label,
    )
    top_k = search.run(
        LabelledVectors(*(column[offset::2] for column in candidates))
        for offset in range(2)
    )

    assert top_k.scored < 0.3 * 200 * 30_000
    for anchor, scores in enumerate(anchors.vectors @ vectors.T):
        is_eligible = ((candidates.labels == anchors.labels[anchor]) == same_label) & (
            candidates.ids != anchor
        )
        for band in range(2):
            in_band_ids = np.flatnonzero(
                is_eligible & (scores >= 5_000) & (scores <= upper_bounds[anchor, band])
            )
            actual_ids = top_k.ids[anchor, band][top_k.scores[anchor, band] > NO_SCORE]
            assert (
                actual_ids.tolist()
                == in_band_ids[np.argsort(-scores[in_band_ids], kind="stable")][
                    :4
                ].tolist()
            )


def test_returns_empty_without_triplets_and_rejects_oversized_values(spark):
    for input_rows in [], [(10, [1.0], 1), *invalid_vector_rows()]:
        assert (
            mine_hard_negatives(
                make_embeddings_df(spark, input_rows), col("vec_id") % 10 == 0
            ).collect()
            == []
        )
    with pytest.raises(ValueError, match="too large for exact scores"):
        mine_hard_negatives(
            make_embeddings_df(spark, [(10, [1e30], 1)]), col("vec_id") % 10 == 0
        )


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_sql):
    embeddings = sample_sql("SELECT vec_id, embedding, label FROM embeddings")
    expected = to_multiset(
        brute_force.hard_negatives(embeddings, lambda vec_id: vec_id % 50 == 0)
    )
    assert (
        expected and to_multiset(queries.hard_negatives(spark, sample_dir)) == expected
    )
