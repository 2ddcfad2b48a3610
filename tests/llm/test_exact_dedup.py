import random
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from syncline.llm import queries, result_sql
from syncline.llm.binary_fuse import BinaryFuseFilter
from syncline.llm.exact_dedup import DedupStore, find_exact_duplicates
from syncline.sources import folders
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text


def make_corpus():
    """Build a corpus where a third of the rows share one base text, with whitespace variants and near misses."""
    rng = random.Random(5)
    texts = [random_text(0 if i % 3 == 0 else rng.randrange(60), 6) for i in range(300)]
    variants = [
        text.replace(" ", rng.choice([" ", " ", "\t", " \r\n", "\x0b\x0c", "\xa0"]))
        for text in texts
    ]
    padded = [f"{rng.choice(['', '', ' ', '  '])}{text}" for text in variants]
    return [
        (doc_id, text, "a")
        for doc_id, text in zip(rng.sample(range(20_000), 300), padded)
    ] + edge_case_rows()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1_000, 11_500, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(-size, size, 2)
    absent_keys = np.arange(1, 2_000_000, 2) + size
    fuse_filter = BinaryFuseFilter.build(np.tile(keys, 2))
    assert (
        fuse_filter.may_contain(keys).all()
        and fuse_filter.may_contain(absent_keys).sum() < 40
    )
    assert size < 100_000 or 8 * fuse_filter.cells.nbytes < 19.5 * size


@pytest.mark.parametrize(
    "settings", [{"batches": 3, "bucket_texts": 20}, {"digest_bits": 5}]
)
def test_matches_brute_force_despite_hash_collisions(spark, settings, either_join):
    result_df = find_exact_duplicates(
        make_documents_df(spark, make_corpus()), **settings
    ).drop("snapshot")
    assert to_multiset(result_df) == to_multiset(
        brute_force.exact_duplicates([row[:2] for row in make_corpus()])
    )


def test_snapshot_writes_are_idempotent_and_reads_prune_buckets(spark, out):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(out, "snapshot-0").rglob("*")
            if path.is_file()
        }

    store = DedupStore(spark, out, bucket_texts=10)
    store.add(
        make_documents_df(spark, [(100 + i, random_text(i, 5)) for i in range(80)]), 0
    )
    initial_mtimes = get_file_mtimes()
    batch_df = make_documents_df(
        spark, [(1, random_text(7, 5)), (3, "new"), (2, "new")]
    )
    with mock.patch.object(folders, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.add(batch_df, 1)

    # Corrupt every bucket except the one holding the duplicate text, so any unnecessary read fails.
    matching_bucket = (
        spark.read.parquet(f"{out}/snapshot-0/texts")
        .filter(f"text = '{random_text(7, 5)}'")
        .first()
        .bucket
    )
    paths_to_corrupt = [
        path
        for path in initial_mtimes
        if path.match("bucket=*/*.parquet")
        and path.parent.name != f"bucket={matching_bucket}"
    ]
    assert get_file_mtimes() == initial_mtimes and len(paths_to_corrupt) >= 7
    for path in paths_to_corrupt:
        path.write_bytes(b"spoilt")
    store.add(batch_df, 1)
    store.add(batch_df.limit(0), 1)
    result_df = (
        store.verdicts()
        .filter("snapshot = 1")
        .select("doc_id", "keep_id", "group_size", "kept")
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 107, 2, False), (2, 2, 2, True), (3, 2, 2, False)]
    )
    assert to_multiset(
        store.texts().filter("origin = 1").select("text")
    ) == to_multiset([["new"]])


def test_job_matches_reference_sql(spark, sample_dir, sample_sql):
    assert to_multiset(queries.exact_dedup(spark, sample_dir)) == to_multiset(
        sample_sql(result_sql.EXACT_DEDUP_SQL)
    )
