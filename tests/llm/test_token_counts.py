import random

import pytest
from pyspark.sql.functions import col

from syncline.llm import queries
from syncline.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    join_fields,
    prose_sections,
)
from syncline.llm.tokenization import Vocabulary
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)

SECTIONED_DOCS_SCHEMA = (
    "doc_id bigint, text string, given array<struct<name:string,start:int,end:int>>"
)


def expected_token_counts(tokenizer, text, sections, rule):
    """Return total, unassigned and per-section (assigned, boundary-crossing) token counts by brute force."""
    token_spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
    counts = [[0, 0] for _ in sections]
    for token_start, token_end in token_spans:
        candidates = []
        for index, (_, start, end) in enumerate(sections):
            if (
                start is not None
                and end is not None
                and (overlap := min(token_end, end) - max(token_start, start)) > 0
            ):
                sort_keys = {
                    "most_overlap": -overlap,
                    "first": max(start, 0),
                    "last": -max(start, 0),
                }
                candidates.append((sort_keys[rule], index))
        if candidates:
            index = min(candidates)[1]
            counts[index][0] += 1
            counts[index][1] += (
                token_start < sections[index][1] or token_end > sections[index][2]
            )
    return (
        len(token_spans),
        len(token_spans) - sum(n_assigned for n_assigned, _ in counts),
        *map(tuple, counts),
    )


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        *(("byte_bpe_50k.tiktoken", rule) for rule in ALLOCATION_RULES),
        ("word_bpe_49k.json", "most_overlap"),
    ],
)
def test_matches_brute_force(spark, name, rule):
    rng = random.Random(4)

    def random_sections(text):
        bounds = [None, *range(-2, min(len(text or ""), 1_000) + 3)]
        return [
            ("any", rng.choice(bounds), rng.choice(bounds))
            for _ in range(rng.randrange(7))
        ]

    doc_rows = (
        make_document_rows(
            f"Unbelievable 😀 naïveté\n\n{random_text(seed, seed % 5)} 日本語"
            for seed in range(60)
        )
        + edge_case_rows()
    )
    rows = [(doc_id, text, random_sections(text)) for doc_id, text, _ in doc_rows] + [
        (1, "no sections", None)
    ]
    tokenizer = Vocabulary.load(name.replace(".tiktoken", ".json")).tokenizer()
    expected = [
        (doc_id, *expected_token_counts(tokenizer, text, sections or [], rule))
        for doc_id, text, sections in rows
    ]
    docs = spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA).coalesce(2)
    result = count_tokens(docs, col("given"), Vocabulary.load(name), rule).collect()
    actual = [
        (
            row.doc_id,
            row.n_tokens,
            row.n_unassigned,
            *(section[3:] for section in row.sections),
        )
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_field_tokens_are_counted_within_concatenated_text(spark):
    records = spark.createDataFrame(
        [("Hello there", None, "world")], "title string, note string, body string"
    )
    text, sections = join_fields(
        {name: col(name) for name in records.columns}, separator=": "
    )
    row = count_tokens(
        records.withColumn("text", text),
        sections,
        Vocabulary.load(queries.COUNT_VOCABULARY),
    ).first()
    assert (row.text, row.n_tokens, row.n_unassigned) == ("Hello there: : world", 5, 2)
    assert row.sections == [
        ("title", 0, 11, 2, 0),
        ("note", 13, 13, 0, 0),
        ("body", 15, 20, 1, 1),
    ]


def test_prose_sections(spark):
    expected_by_text = {
        "One. Two\nThree\nEnd": ["One. ", "Two\nThree\n", "End"],
        "a.b": ["a.b", "", ""],
        "\nx": ["\n", "", "x"],
    }
    for text, sections in (
        make_documents_df(spark, make_document_rows(expected_by_text))
        .select("text", prose_sections(col("text")))
        .collect()
    ):
        assert [text[start:end] for _, start, end in sections] == expected_by_text[text]


def test_encodes_very_long_whitespace_run():
    starts, ends = Vocabulary.load(queries.COUNT_VOCABULARY).span_encoder()(
        " " * 1_100_000 + "end"
    )
    assert (len(starts), starts[-1], ends[-1]) == (1_100_000, 1_099_999, 1_100_003)


def test_query_accounts_for_every_token_in_sample(spark, sample_dir, sample_sql):
    tokenizer = Vocabulary.load("byte_bpe_50k.json").tokenizer()
    rows = sample_sql("SELECT doc_id, text FROM documents")
    totals = [(doc_id, len(tokenizer.encode(text))) for doc_id, text in rows]
    result = (
        queries.token_counts(spark, sample_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, total, total) for doc_id, total in totals
    )
