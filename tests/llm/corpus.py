"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

DOCS_SCHEMA = "doc_id bigint, text string, source string"

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "others part salt text_hash spans lines words result share attributed found_id found_hash fingerprint size"
    " target copies n_words n_removed n_lines kept n_tokens sections secrets toxicity label ranges a.b"
    " digest origin bucket row_no"
).split()


def random_text(seed, n_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows():
    """Return rows covering nulls in each column, empty and long texts, unusual whitespace, duplicate IDs and rows."""
    duplicate_row = (
        9_004,
        "\n".join(random_text(f"repeated {line}", 9) for line in range(8)),
        "b",
    )
    return [
        (9_000, None, "a"),
        (9_001, "", None),
        (9_002, " \t\r\n\x0b\x0c ", "a"),
        (
            9_003,
            "\n".join(random_text(f"long {line}", 12) for line in range(5_000)),
            "b",
        ),
        duplicate_row,
        duplicate_row,
        (9_005, random_text("tie 1", 50), "a"),
        (9_005, random_text("tie 2", 50), "é"),
        (None, random_text("no id 1", 45), "a"),
        (None, random_text("no id 2", 45), None),
        (None, None, None),
        (9_006, "  Éa b c\x1cd 😀 ΣΑΣ é ́ İ\r\nx\x00y\n\n", "Z"),
        (-(1 << 62), "one", "a"),
    ]


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return spark.createDataFrame(
        [(*row, "a")[:3] for row in rows], DOCS_SCHEMA
    ).coalesce(3)


def make_document_rows(texts):
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    ).coalesce(3)


def invalid_vector_rows():
    """Return rows whose vector is null or has a null or non-finite component."""
    vectors = (
        None,
        [0.5, None],
        [float("nan"), 0.5],
        [0.5, float("inf")],
        [float("-inf")],
    )
    return [(9_000 + 10 * i, vector, 1) for i, vector in enumerate(vectors)]
