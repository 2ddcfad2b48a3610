import duckdb
import pyarrow as pa

from syncline.llm import queries
from syncline.llm.quality import (
    DEFAULT_RULES,
    TextMetrics,
    Rule,
    evaluate_quality,
    plan_cascade,
)
from syncline.llm.result_sql import QUALITY_RULES_SQL
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_document_rows,
    edge_case_rows,
    random_text,
)

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def keyword_stuffed_text(seed, n_repeats):
    return " ".join(f"buy now {word}" for word in random_text(seed, n_repeats).split())


def mixed_quality_texts():
    """Return a mix of clean and low-quality texts. Most of the latter violate several rules."""
    texts = [random_text(seed, 40 + seed) for seed in range(60)]
    texts += [f"{random_text(seed, 30).upper()}\n" * 5 for seed in range(40)]
    texts += [keyword_stuffed_text(seed, 20) + " #" * (seed % 12) for seed in range(30)]
    return texts + [" ".join(map(str, range(seed))) for seed in range(30)]


def test_edge_cases_match_sql_and_brute_force(spark):
    # In each pair, the first text is exactly at a threshold and the second is just past it.
    texts = [
        *(f"a b c d e {random_text(1, n_words)} a b c d e" for n_words in (40, 39)),
        *(f"{random_text(2, 19)} {'#' * n_symbols}" for n_symbols in (2, 3)),
        *(random_text(3, n_words) for n_words in (10, 9)),
        *(random_text(4, 20) + "\nagain" * n_lines for n_lines in (3, 4)),
        *(
            " ".join([random_text(5, 10), *map(str, range(100, 100 + n_numbers))])
            for n_numbers in (10, 11)
        ),
        *(
            f"{keyword_stuffed_text(6, 5)} {random_text(6, n_words)}"
            for n_words in (35, 34)
        ),
        "aa " * 6,
        "x\nx\r\nx\n \n \n\nx",
        *(text for _, text, _ in edge_case_rows()),
    ]
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
        )
        expected = conn.sql(
            f"SELECT * EXCLUDE base_failed FROM ({QUALITY_RULES_SQL}) ORDER BY 1"
        ).fetchall()
    assert [row[-1] for row in expected[:12]] == [True, False] * 6
    assert [row[1:] for row in expected] == list(map(brute_force.quality, texts))
    result = evaluate_quality(
        make_documents_df(spark, make_document_rows(texts)), report=METRIC_COLUMNS
    )
    assert to_multiset(result.select("doc_id", *METRIC_COLUMNS, "kept")) == to_multiset(
        expected
    )


def test_rules_are_ordered_by_selectivity_per_cost_and_short_circuit(spark):
    calls = spark.sparkContext.accumulator(0)

    def with_cost(cost, predicate):
        def rule(metrics):
            metrics.spend(f"a scan of {cost} bytes", n_bytes=cost)
            return predicate(metrics)

        return rule

    rules = [
        Rule("never", with_cost(90, lambda metrics: calls.add(1))),
        Rule("costly", with_cost(3_000, lambda metrics: metrics.n_words % 4 != 1)),
        Rule("redundant", with_cost(500, lambda metrics: metrics.n_words % 4 == 0)),
        Rule("cheap", with_cost(100, lambda metrics: metrics.n_words % 2 == 0)),
    ]
    docs = make_documents_df(
        spark,
        make_document_rows(random_text(n_words, n_words) for n_words in range(100)),
    )
    plan = [
        (estimate.rule.name, estimate.selectivity)
        for estimate in plan_cascade(docs, rules)
    ]
    assert plan == [("cheap", 0.5), ("costly", 0.5), ("never", 0), ("redundant", 0)]

    result = evaluate_quality(docs, rules)
    calls.value = 0
    assert to_multiset(result.select("kept", "rejected_by")) == {
        (False, "cheap"): 50,
        (False, "costly"): 25,
        (True, None): 25,
    }
    assert calls.value == 25


def test_shared_metric_cost_is_counted_once(spark):
    rules = [
        Rule("short", lambda metrics: metrics.n_words < 2),
        Rule("long", lambda metrics: metrics.n_words > 2),
    ]
    docs = make_documents_df(spark, make_document_rows(["a", "b", "c d", "e f g"]))
    assert [estimate[1:] for estimate in plan_cascade(docs, rules)] == [
        (0.5, (10 + 30 * 7) / 4),
        (0.5, 0),
    ]
    assert [
        estimate.steps for estimate in plan_cascade(docs, rules, report=["n_words"])
    ] == [0, 0]


def test_rejected_by_is_first_failed_rule_in_plan_regardless_of_partitioning(spark):
    texts = mixed_quality_texts()
    docs = make_documents_df(spark, make_document_rows(texts))
    violations = [brute_force.evaluate_quality_rules(text)[1] for text in texts]
    plan, passing = plan_cascade(docs), violations
    for rule, selectivity, _ in plan:
        assert selectivity == sum(failed[rule.name] for failed in passing) / len(
            passing
        )
        passing = [failed for failed in passing if not failed[rule.name]]

    expected = [
        next(
            (estimate.rule.name for estimate in plan if failed[estimate.rule.name]),
            None,
        )
        for failed in violations
    ]
    for n_partitions in (1, 5):
        result = evaluate_quality(docs.repartition(n_partitions)).select(
            "doc_id", "rejected_by"
        )
        assert to_multiset(result) == to_multiset(enumerate(expected))


def test_planned_rule_order_reduces_cost_on_rejected_texts(spark):
    def evaluation_cost(text, rules, consume):
        metrics = TextMetrics(text.encode())
        consume(rule.rejects(metrics) for rule in rules)
        return sum(metrics.spent.values())

    planned_rules = [
        estimate.rule
        for estimate in plan_cascade(
            make_documents_df(spark, make_document_rows(mixed_quality_texts()))
        )
    ]
    rejected_texts = [
        text for text in mixed_quality_texts() if not brute_force.quality(text)[-1]
    ]
    strategies = (planned_rules, any), (DEFAULT_RULES, any), (DEFAULT_RULES, list)
    planned_cost, default_cost, exhaustive_cost = (
        sum(evaluation_cost(text, *strategy) for text in rejected_texts)
        for strategy in strategies
    )
    assert 5 * planned_cost < default_cost < exhaustive_cost


def test_query_matches_sql_and_agrees_with_labels(spark, sample_dir, sample_sql):
    rows = queries.quality_rules(spark, sample_dir).collect()
    assert to_multiset(rows) == to_multiset(sample_sql(QUALITY_RULES_SQL))
    labels = dict(sample_sql("SELECT doc_id, quality FROM labels"))
    confusion = to_multiset(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )
