import random

import pytest

from syncline.llm import queries
from syncline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)


def make_question(seed, n_words):
    return random_text(seed, n_words).replace("w", "q")


INSTRUCTION = make_question("instruction", 30)
ITEMS = [
    *((size, make_question(size, size)) for size in (3, 5, 14, 30, 59, 90)),
    *(
        (100 + variant, f"{INSTRUCTION} {make_question(f'variant {variant}', 6)}")
        for variant in range(4)
    ),
    (200, "tick tock " * 10),
    (201, make_question(14, 14).upper()),
    (30, make_question(30, 30)),
    (None, make_question("no id", 20)),
    (202, None),
    (203, "?!"),
]


def make_corpus():
    rng = random.Random(3)
    texts = [f"{INSTRUCTION} {random_text('answer', 9)}", "tock tick " * 30]
    for _, item in ITEMS[:-2]:
        texts += [
            item,
            f"{random_text(item, rng.randrange(70))} ({item.upper().replace(' ', ' | ')}) {item}",
        ]
        texts += [
            " ".join(item.split()[start:end])
            for start, end in ((1, None), (0, -2), (4, -7), (0, 20))
        ]
        for _ in range(4):
            words = item.split()
            edit_pos = rng.choice([0, 1, rng.randrange(len(item.split()))])
            words[edit_pos : edit_pos + rng.randrange(3)] = ["edit"] * rng.randrange(3)
            texts.append(
                " ".join(
                    [
                        random_text(edit_pos, rng.randrange(70)),
                        *words,
                        random_text(-edit_pos, rng.randrange(5)),
                    ]
                )
            )
    return (
        make_document_rows(texts)
        + [(None, ITEMS[3][1], None), (2, texts[2], "a")]
        + edge_case_rows()
    )


def make_benchmark_df(spark, items=tuple(ITEMS)):
    return spark.createDataFrame(list(items), "item_id bigint, text string").coalesce(2)


@pytest.mark.parametrize(
    ("settings", "blocks"),
    [
        ({}, 6),
        ({"shingle_words": 3, "min_similarity": 0.5, "max_distance": 7}, 3),
        ({"max_distance": 4}, 5),
    ],
)
def test_matches_brute_force(spark, settings, blocks):
    expected = brute_force.contamination(
        [row[:2] for row in make_corpus()], ITEMS, **settings
    )
    assert any(similarity < 1 for *_, similarity in expected)
    matches_df = find_contamination(
        make_documents_df(spark, make_corpus()),
        make_benchmark_df(spark),
        blocks=blocks,
        **settings,
    )
    assert to_multiset(matches_df.drop("text_hash")) == to_multiset(expected)


def test_drops_only_contaminated_rows(spark, either_join):
    clean = [
        (1, random_text(1, 80), "a"),
        (2, f"{INSTRUCTION} {random_text(2, 40)}", "a"),
        *edge_case_rows(),
    ]
    contaminated = [
        (1, f"{random_text(3, 9)}\n{make_question(59, 59)}", "b"),
        (None, make_question(14, 14), None),
    ]
    assert to_multiset(
        drop_contaminated(
            make_documents_df(spark, clean + contaminated * 2), make_benchmark_df(spark)
        )
    ) == to_multiset(clean)


def test_truncated_item_matches_down_to_similarity_threshold(spark):
    words = make_question(59, 59).split()
    docs_df = make_documents_df(
        spark, [(n_words, " ".join(words[:n_words])) for n_words in (58, 48, 47, 4)]
    )
    matches_df = find_contamination(docs_df, make_benchmark_df(spark)).select(
        "doc_id", "item_id", "n_words", "similarity"
    )
    assert to_multiset(matches_df) == to_multiset(
        [(58, 59, 58, round(54 / 55, 9)), (48, 59, 48, 0.8)]
    )


def test_questions_match_without_shared_instruction_prefix(spark):
    items = [
        (i, f"{make_question('shared', 20)} {make_question(f'own {i}', 50)}")
        for i in range(100)
    ]
    docs = [(i, make_question(f"own {i}", 50)) for i in range(30)]
    expected = brute_force.contamination(docs, items)
    matches_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    ).drop("text_hash")
    assert to_multiset(matches_df) == to_multiset(expected) and len(expected) > 25


def test_short_item_requires_whole_document_match(spark):
    clean = [(1, "She said yes.", "a"), (2, f"Yes. {random_text(1, 30)}", "a")]
    result_df = drop_contaminated(
        make_documents_df(spark, [*clean, (3, "YES")]),
        make_benchmark_df(spark, [(1, "Yes.")]),
    )
    assert to_multiset(result_df) == to_multiset(clean)


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents_df(spark, edge_case_rows()), make_benchmark_df(spark, [])
    ).isEmpty()


def test_job_finds_all_verbatim_matches_in_sample(spark, sample_dir, sample_sql):
    verbatim = sample_sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    matches = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
    }
    assert verbatim and matches >= set(verbatim) and len(matches) <= 1.2 * len(verbatim)
