"""The operators that must hold up under hot keys and long chains, and the plans that they produce."""

import json
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lead,
    spark_partition_id,
    struct,
    when,
)

from syncline.catalog import Catalog
from syncline.operators import capture, graphs, replay
from syncline.operators.joins import salted_join, skew_join
from syncline.operators.timelines import (
    Timeline,
    next_value,
    max_before,
    last_before,
    match_spans,
    running_count,
    running_sum,
)
from syncline.plans.monitoring import changed_records_estimate
from syncline.plans.replication import read_changes
from syncline.sources.tables import INPUT_TASKS_SETTING, read_table
from tests.rows import make_command, make_record, make_request
from tests.support import (
    assert_matches_reference,
    read_output,
    collect_row_counts,
    run_job,
)


def get_executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """A third of the rows have one key, and all of its rows share their first order column."""
    is_hot = col("id") % 3 == 0
    return spark.range(12_000).select(
        when(is_hot, -1).otherwise(col("id") % 500).alias("key"),
        when(is_hot, 0).otherwise(col("id") % 7).alias("time"),
        "id",
        when(col("id") % 1_999 < 3, F.hash("id")).alias("rare"),
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [["key"], []])
def test_a_sliced_timeline_equals_a_plain_window(skewed, keys):
    timeline = Timeline.of(skewed, keys, ["time", "id"]).with_running(
        count=running_count(),
        last=last_before("rare"),
        greatest=max_before("rare"),
        next=next_value("id"),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    plain = skewed.withColumns(
        {
            "count": count("*").over(window),
            "last": last("rare", ignorenulls=True).over(before),
            "greatest": F.max("rare").over(before),
            "next": lead("id").over(window),
        }
    ).withColumn("sum", F.sum("count").over(window))
    assert collect_row_counts(
        timeline.with_running(sum=running_sum(col("count"))).rows.select(plain.columns)
    ) == collect_row_counts(plain)


@pytest.mark.usefixtures("tiny_slices")
def test_a_hot_key_is_spread_over_the_tasks(skewed, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    counted = (
        Timeline.of(skewed, ["key"], ["time", "id"])
        .with_running(count=running_count())
        .rows
    )
    loads = Counter(
        row[0] for row in counted.select(spark_partition_id(), "count").collect()
    )
    assert max(loads.values()) < 12_000 / 8


def test_a_join_to_an_aggregate_is_split_where_it_is_skewed(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    regrouped = joined.groupBy("key").agg(F.max(struct("id", "count")))
    assert len(regrouped.collect()) == 501
    assert "skew=true" in get_executed_plan(regrouped)


@pytest.mark.usefixtures("tiny_slices")
def test_spans_meet_exactly_the_points_inside_them(spark):
    rng = random.Random(0)
    points = [(rng.choice("aab"), 2 * number) for number in range(300)]
    ends = (sorted(rng.sample(range(-5, 605, 2), 2)) for _ in range(60))
    spans = [
        (
            rng.choice("abc"),
            span,
            rng.choice([opens, opens, None]),
            rng.choice([closes, closes, None]),
        )
        for span, (opens, closes) in enumerate(ends)
    ]
    expected = Counter(
        (key, at, span)
        for key, at in points
        for span_key, span, opens, closes in spans
        if key == span_key
        and (opens is None or opens < at)
        and (closes is None or at < closes)
    )
    with mock.patch("syncline.operators.timelines._RANKS_PER_BLOCK", 16):
        matched = match_spans(
            spark.createDataFrame(points, "key string, at int"),
            spark.createDataFrame(spans, "key string, span int, opens int, closes int"),
            ["key"],
        )
    assert collect_row_counts(matched.select("key", "at", "span")) == expected


def test_long_chains_and_loops_take_few_passes(spark):
    chain = [(node, node - 1) for node in range(1, 601)]
    loops = [
        (1000, 1000),
        (1001, 1000),
        *((node, 2000 + (node + 1) % 500) for node in range(2000, 2500)),
    ]
    with mock.patch.object(graphs, "stage", wraps=graphs.stage) as passes:
        walks = graphs.follow_parents(
            spark.createDataFrame(chain + loops, "node long, parent long")
        )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in loops
    ]
    assert collect_row_counts(walks) == Counter(expected)
    assert passes.call_count <= 13


def test_a_salted_join_spreads_a_hot_key_without_adaptive_execution(
    spark, skewed, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = spark.range(-1, 400).select(
        col("id").alias("key"), (2 * col("id")).alias("value")
    )
    joined = salted_join(skewed, lookup, ["key"], spread_by="id")
    assert collect_row_counts(joined) == collect_row_counts(
        skewed.join(lookup, "key", "left")
    )
    loads = Counter(
        row[0] for row in joined.select(spark_partition_id(), "value").collect()
    )
    assert max(loads.values()) < 12_000 / 8


def test_components_of_a_shuffled_path_and_a_big_star(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (9000, 9000),
    ]
    with mock.patch.object(graphs, "stage", wraps=graphs.stage) as passes:
        components = graphs.connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 3000), 5000)
    ]
    assert collect_row_counts(components) == Counter(expected)
    assert passes.call_count <= 10


@pytest.mark.usefixtures("tiny_slices")
def test_a_long_chain_of_dependent_upserts_takes_few_passes(spark, dataset, out):
    """Each upsert finds the record only through the value that the one before it wrote."""
    steps = [("phone", "email"), ("email", "phone")] * 100
    chain = [
        make_command(
            number,
            "upsert",
            search_on=searched,
            **{searched: number, written: number + 1},
        )
        for number, (searched, written) in enumerate(steps)
    ]
    data = dataset(target_records=[make_record("12x1", phone=0)], write_commands=chain)
    with mock.patch.object(replay, "_match", wraps=replay._match) as passes:
        result = run_job(spark, "command_log_replay", data, out)
    assert_matches_reference("command_log_replay", result, data)
    assert {row.record_ref for row in result.rows} == {"12x1"}
    assert passes.call_count <= 6


def test_a_long_chain_of_upserts_that_spoil_each_other_takes_few_passes(
    spark, dataset, out
):
    """An accepted upsert gives its record the value that the next one searches for, making that one ambiguous."""
    steps = list(enumerate([("phone", "email"), ("email", "phone")] * 30))
    data = dataset(
        target_records=[
            make_record(f"12x{number}", **{searched: number})
            for number, (searched, _) in steps
        ],
        write_commands=[
            make_command(
                number,
                "upsert",
                search_on=searched,
                **{searched: number, written: number + 1},
            )
            for number, (searched, written) in steps
        ],
    )
    with mock.patch.object(replay, "_match", wraps=replay._match) as passes:
        assert_matches_reference(
            "command_log_replay", run_job(spark, "command_log_replay", data, out), data
        )
    assert Counter(row["outcome"] for row in read_output(out, "outcomes")) == {
        "updated": 30,
        "ambiguous": 30,
    }
    assert passes.call_count <= 8


def test_rehearsals_of_several_stretches_give_the_sequential_result(spark, odd, out):
    with mock.patch.multiple(
        replay,
        _PASSES_BEFORE_REHEARSALS=0,
        _COMMANDS_PER_STRETCH=20,
        _MAX_REHEARSED_HOLDERS=2,
    ):
        assert_matches_reference(
            "command_log_replay", run_job(spark, "command_log_replay", odd, out), odd
        )


def test_revises_of_a_module_with_many_fields(spark, dataset, out):
    names = [f"field_{number}" for number in range(120)]
    revises = [
        make_request(
            n, "update_topic", value={"id": "12x1", names[7 * n % 120]: n % 3 or None}
        )
        for n in range(150)
    ]
    data = dataset(
        module_settings=[("Contacts", "12", names, None, None)],
        target_records=[make_record("12x1", field_119="stored")],
        request_messages=revises,
    )
    assert_matches_reference(
        "revise_replies", run_job(spark, "revise_replies", data, out), data
    )


def test_capture_pushes_its_time_bounds_down_and_never_shuffles(
    spark, sample, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    changes = capture.scan_changes(
        read_table(spark, sample.path, "source_changes"), 1, 2 * 10**15
    )
    resolved = capture.resolve_modules(changes, Catalog.load(spark, sample.path))
    plan = get_executed_plan(
        capture.encode_changes(capture.flag_malformed_updates(resolved), "topic")
    )
    assert "GreaterThan(modified_at" in plan and "LessThanOrEqual(modified_at" in plan
    assert "Exchange" not in plan


def test_input_is_dealt_out_only_on_request(spark, sample, configure):
    assert "Exchange" not in get_executed_plan(
        read_table(spark, sample.path, "change_messages")
    )
    configure(INPUT_TASKS_SETTING, 3)
    assert (
        read_table(spark, sample.path, "change_messages")
        .select(spark_partition_id())
        .distinct()
        .count()
        == 3
    )


def test_each_key_and_value_is_parsed_once_in_the_jvm(spark, sample):
    plan = get_executed_plan(
        read_changes(
            spark, sample.path, Catalog.load(spark, sample.path), "first_topic"
        )
    )
    assert plan.count("parseJson") == 2
    assert "EqualTo(topic,first_topic)" in plan and "Python" not in plan


def test_reports_read_only_the_columns_they_need(spark, sample):
    plan = get_executed_plan(changed_records_estimate(spark, sample.path))
    assert "ReadSchema: struct<record_id:string,modified_at:timestamp_ntz>" in plan
