import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from syncline.llm import queries
from syncline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    near_duplicate_groups,
    shard_masks,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)

ALL_BITS = (1 << 64) - 1


def expected_groups(rows, shingle_words=4, max_distance=4):
    """Return the ``(row, fingerprint)`` pairs of each near-duplicate group, with its representative first."""
    fingerprinted = [
        (row, brute_force.fingerprint(row[1], shingle_words)) for row in rows
    ]
    fingerprinted.sort(key=lambda pair: brute_force.doc_sort_key(*pair[0][:2]))
    groups = brute_force.components(
        [fingerprint for _, fingerprint in fingerprinted], max_distance
    )
    return [
        [
            (row, fingerprint)
            for row, fingerprint in fingerprinted
            if fingerprint in group
        ]
        for group in groups
    ]


def near_duplicate_rows():
    texts = [
        f"{random_text(seed % 3, 400)} {random_text(seed, seed % 11)}"
        for seed in range(60)
    ]
    return (
        make_document_rows(
            [*texts, texts[0].upper(), "two words", "TWO\nwords", "É", "é"]
        )
        + edge_case_rows()
    )


@pytest.mark.parametrize(
    "settings", [{}, {"shingle_words": 2, "max_distance": 0}, {"max_distance": 20}]
)
def test_groups_match_brute_force(spark, settings):
    expected = [
        (
            row[0],
            brute_force.to_signed64(fingerprint),
            group[0][0][0],
            len(group),
            row == group[0][0],
        )
        for group in expected_groups(near_duplicate_rows(), **settings)
        for row, fingerprint in group
    ]
    result = near_duplicate_groups(
        make_documents_df(spark, near_duplicate_rows()), tile_size=3, **settings
    )
    assert to_multiset(result.drop("text_hash")) == to_multiset(expected)


def test_keeps_one_row_per_group(spark, either_join):
    expected = [group[0][0] for group in expected_groups(near_duplicate_rows())]
    assert to_multiset(
        drop_near_duplicates(make_documents_df(spark, near_duplicate_rows()))
    ) == to_multiset(expected)


def test_ties_on_id_and_text_are_broken_deterministically(spark):
    rows = [(1, "one and the same text", source) for source in "cadb"]
    assert to_multiset(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset([rows[1]])


@pytest.mark.parametrize(
    ("tile_size", "shard_size"), [(1_024, 16_384), (16, 100), (64, 0.01)]
)
def test_tiling_preserves_connected_components_and_bounds_edges_in_dense_groups(
    spark, tile_size, shard_size
):
    rng = random.Random(2)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = {flip_bits(0x0123456789ABCDEF, 2) for _ in range(600)} | {
        0,
        15,
        ALL_BITS,
        ALL_BITS >> 5,
    }
    for _ in range(300):
        fingerprints |= {
            value := rng.getrandbits(64),
            flip_bits(value, rng.choice([4, 5])),
        }
    fingerprints_df = spark.createDataFrame(
        [(brute_force.to_signed64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, 4, tile_size, shard_size
    ).collect()

    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if b & ALL_BITS not in components[a & ALL_BITS]:
            merged = components[a & ALL_BITS] | components[b & ALL_BITS]
            components |= dict.fromkeys(merged, merged)
    assert set(components.values()) == brute_force.components(fingerprints, 4)
    assert len(edges) < 5 * len(fingerprints)


@given(st.floats(0, 1e9), st.sets(st.integers(0, 63), max_size=6))
def test_fingerprints_within_max_distance_share_a_shard(n_shards, flipped_bits):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in shard_masks(n_shards, len(flipped_bits))
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_sql):
    groups = expected_groups(sample_sql("SELECT doc_id, text FROM documents"))
    assert any(len({fingerprint for _, fingerprint in group}) > 1 for group in groups)
    expected = [
        (row[0], f"{fingerprint:016x}", group[0][0][0])
        for group in groups
        for row, fingerprint in group
    ]
    assert to_multiset(queries.simhash_groups(spark, sample_dir)) == to_multiset(
        expected
    )
