import pytest
from pyspark.sql.functions import size

from syncline.llm import line_dedup, queries
from syncline.llm.line_dedup import remove_repeated_chunks
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)


def lines(seed, count):
    return [random_text(f"{seed} {line}", 4) for line in range(count)]


def make_corpus():
    block = lines("shared", 30)
    texts = [
        "\n".join([*lines(seed, seed % 5), *block, *lines(-seed, seed % 3)])
        for seed in range(1, 25)
    ]
    texts += [
        "\n".join(lines("self", 12) * 3),
        "same\n" * 20,
        "\r\n".join(block),
        "alone",
        "alone",
        "\n\n\n",
        "\n\n\n",
    ]
    return (
        make_document_rows(texts) + [(None, "\n".join(block), "a")] + edge_case_rows()
    )


def assert_equals_brute_force(spark, keep_first=True, digest=tuple, **settings):
    deduped_texts = brute_force.without_repeated_chunks(
        [row[:2] for row in make_corpus()], keep_first, digest, **settings
    )
    result_df = remove_repeated_chunks(
        make_documents_df(spark, make_corpus()), keep_first=keep_first, **settings
    )
    expected = [
        (doc_id, deduped_texts[doc_id, text], source)
        for doc_id, text, source in make_corpus()
    ]
    assert to_multiset(result_df.select("doc_id", "text", "source")) == to_multiset(
        expected
    )


def test_matches_brute_force(spark, either_join):
    assert_equals_brute_force(spark)


@pytest.mark.parametrize(
    "settings",
    [
        {"keep_first": False, "rolling_lines": 3, "min_lines": 3},
        {"rolling_lines": 1, "min_lines": 1},
    ],
)
def test_matches_brute_force_with_custom_settings(spark, settings):
    assert_equals_brute_force(spark, **settings)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: size(chunk) % 3)
    assert_equals_brute_force(spark, digest=lambda chunk: len(chunk) % 3)


def test_removes_duplicate_block_at_any_offset(spark):
    rows = (
        remove_repeated_chunks(make_documents_df(spark, make_corpus()[:24]))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].n_removed_lines == 0
    for row, (_, text, _) in zip(rows[1:], make_corpus()[1:]):
        removed_lines = [
            line
            for start, end in row.removed_chunks
            for line in text.split("\n")[start:end]
        ]
        assert row.n_lines == text.count("\n") + 1
        assert row.n_removed_lines == len(removed_lines) >= 20 and set(
            removed_lines
        ) <= set(lines("shared", 30))


def test_removes_at_least_90_percent_of_long_duplicate_blocks_and_repeated_lines(spark):
    def make_text(length, block, copy):
        unique = lines(f"{length} {block} {copy}", 10)
        return "\n".join(
            [
                *unique[: 3 + copy],
                *lines(f"block {length} {block}", length),
                *unique[3 + copy :],
            ]
        )

    rows = [
        (copy, make_text(n, block, copy), str(n))
        for n in (10, 20)
        for block in range(400)
        for copy in range(2)
    ]
    rows += [(copy, "again\n" * (1_000 - copy), "run") for copy in range(2)]
    avg_removed_df = (
        remove_repeated_chunks(make_documents_df(spark, rows))
        .groupBy("source", "doc_id")
        .avg("n_removed_lines")
    )
    mean = {
        (source, copy): n_lines for source, copy, n_lines in avg_removed_df.collect()
    }
    assert (
        mean["10", 0] == mean["20", 0] == 0
        and 9 <= mean["10", 1] <= 10
        and 19.5 <= mean["20", 1] <= 20
    )
    assert mean["run", 0] > 980 and mean["run", 1] > 990


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_sql):
    deduped_texts = brute_force.without_repeated_chunks(
        sample_sql("SELECT doc_id, text FROM documents"), keep_first=True
    )
    assert any(
        text != deduped_text for (_, text), deduped_text in deduped_texts.items()
    )
    expected = [
        (doc_id, deduped_text) for (doc_id, _), deduped_text in deduped_texts.items()
    ]
    assert to_multiset(
        queries.line_dedup(spark, sample_dir).select("doc_id", "text")
    ) == to_multiset(expected)
