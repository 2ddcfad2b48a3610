import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from syncline.llm import queries, tokenization
from syncline.llm.token_store import TokenStore, write_tokens
from syncline.llm.tokenization import IdEncoder, Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.STORE_VOCABULARY)


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return IdEncoder(vocabulary), vocabulary.tokenizer()


def expected_ids(rows, vocabulary, eos_id):
    """Tokenize each text in full and return ``(doc_id, start offset, packed token IDs)`` per document."""
    tokenizer, rows = vocabulary.tokenizer(), sorted(
        rows, key=lambda row: brute_force.doc_sort_key(row[0], row[1] or "")
    )
    sequences = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, eos_id]
        for row in rows
    ]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], start, np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, sequences)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, tmp_path, name):
    rows = edge_case_rows() + make_document_rows(
        [*(random_text(seed, seed) for seed in range(60)), "a<|endoftext|>b it's"]
    )
    path = str(tmp_path / "a store é")
    vocabulary = Vocabulary.load(name)
    write_tokens(
        make_documents_df(spark, rows), path, vocabulary, 7, shard_bytes=40_000
    )
    assert to_multiset(TokenStore(spark, path).read()) == to_multiset(
        expected_ids(rows, vocabulary, 7)
    )


def test_heavily_duplicated_rows_are_distributed_across_shards(
    spark, vocabulary, tmp_path
):
    rows = [(5, random_text("hot", 8), "a")] * 900 + [
        (4, "before", "a"),
        (6, "after", "a"),
    ]
    store = write_tokens(
        make_documents_df(spark, rows), str(tmp_path), vocabulary, 1, shard_bytes=10_000
    )
    assert store.index().groupBy("file").count().agg(F.max("count")).first()[0] < 600
    assert to_multiset(store.read()) == to_multiset(expected_ids(rows, vocabulary, 1))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\x0b'́ Σ.,1", "'s", "Ab", "<|endoftext|>"])
            | st.text()
        ).map("".join)
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.is_wordwise
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.text(tokenization._PLAIN_LETTERS, min_size=1),
    st.sampled_from(tokenization._MARKS),
)
def test_plain_word_fast_path_matches_full_tokenizer(encoders, letters, punctuation):
    encoder, tokenizer = encoders
    expected = tokenizer.encode(letters + punctuation, add_special_tokens=False).ids
    assert encoder._takes_plain_words
    assert (
        np.frombuffer(
            encoder._encode_plain(letters + punctuation), encoder.dtype
        ).tolist()
        == expected
    )


def test_word_cache_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_WORDS", 10)
    encoder = IdEncoder(vocabulary)
    text = random_text(1, 200)
    for _ in range(2):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == vocabulary.tokenizer().encode(text).ids
        )
    assert len(encoder._remembered) == 10


def test_short_documents_compress_better_with_dictionary_and_support_random_access(
    spark, vocabulary, tmp_path
):
    rows = make_document_rows(
        f"{random_text(seed % 20, 15)} {random_text(seed, 3)} {random_text(seed % 7, 10)}"
        for seed in range(1_500)
    )
    store = write_tokens(
        make_documents_df(spark, rows),
        str(tmp_path),
        vocabulary,
        1,
        dictionary_bytes=16 << 10,
    )
    expected = expected_ids(rows, vocabulary, 1)
    baseline_bytes = sum(
        len(zstandard.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes()))
        for *_, ids in expected
    )
    assert store.index().agg(F.sum("n_bytes")).first()[0] < baseline_bytes / 2
    assert to_multiset(store.read(col("doc_id").isin(3, 4, 9, 1_499))) == to_multiset(
        expected[doc_id] for doc_id in (3, 4, 9, 1_499)
    )


def test_store_rejects_overwrite_ignores_orphans_and_detects_corruption(
    spark, vocabulary, tmp_path
):
    docs = make_documents_df(spark, make_document_rows(["some text"]))
    store = write_tokens(docs, str(tmp_path), vocabulary, 1)
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), vocabulary, 1)

    # Orphan files from failed tasks are ignored. The corruption that follows is simulated.
    (shard,) = tmp_path.glob("*/shards/*.bin")
    shard.with_name("000000-lost.bin").write_bytes(b"half a shard")
    assert store.read().count() == 1
    shard.write_bytes(bytes(40) + shard.read_bytes()[40:])
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        store.read().collect()
    (shard.parent.parent / "dictionary").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path))


def test_query_matches_reference_tokenizer_on_sample(
    spark, vocabulary, sample_dir, sample_sql
):
    expected = expected_ids(
        sample_sql("SELECT doc_id, text FROM documents"), vocabulary, 1
    )
    digests = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected
    ]
    assert to_multiset(queries.token_output(spark, sample_dir)) == to_multiset(digests)
