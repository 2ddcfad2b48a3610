"""Test sketch estimates against exact values and ML models against held-out data."""

import json
import math
import os
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel

from syncline.models.refusals import build_call_features, score_calls
from syncline.sources.tables import read_table
from tests.rows import NOON, make_record
from tests.sequential import replication, source
from tests.sequential.values import (
    START,
    get_field_text,
    parse_fields,
    flatten_populated_fields,
    group_by,
    to_millis,
    module_of,
    parse_timestamp,
    stored_records,
)
from tests.support import read_dataset, read_output, run_job


@pytest.fixture(scope="module")
def large():
    return read_dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(params=["large", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_changed_record_estimates_are_within_tolerance(spark, data, out):
    rows = (
        row
        for row in data.tables["source_changes"]
        if module_of(data.tables, row["record_id"])
    )
    daily_changes = group_by(
        rows,
        lambda row: (
            module_of(data.tables, row["record_id"]),
            row["modified_at"].date(),
        ),
    )
    seen, expected = {}, []
    for (module, day), changes in sorted(daily_changes.items()):
        ids = {row["record_id"] for row in changes}
        seen[module] = seen.get(module, set()) | ids
        expected.append(
            (
                module,
                day,
                len(changes),
                approx_count(len(ids)),
                approx_count(len(seen[module])),
            )
        )
    assert (
        sorted(map(tuple, run_job(spark, "changed_records_estimate", data, out).rows))
        == expected
    )


def test_distinct_value_estimates_are_within_tolerance(spark, data, out):
    non_empty = (
        row for row in flatten_populated_fields(stored_records(data.tables)) if row[3]
    )
    by_field = group_by(non_empty, lambda row: (row[0], row[2]))
    rows = sorted(run_job(spark, "search_field_profile", data, out).rows)
    expected = [
        (*key, len(group), approx_count(len({row[3] for row in group})))
        for key, group in sorted(by_field.items())
    ]
    assert [row[:4] for row in rows] == expected
    assert all(
        0 < row.selectivity == row.distinct_values / row.filled <= 1 for row in rows
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data, out):
    lags = {}
    for change in replication.valid(data.tables):
        if modified_at := parse_timestamp(
            get_field_text(change["value"], "modifiedtime")
        ):
            key = change["module"], change["sent_at"].date()
            lags.setdefault(key, []).append(to_millis(change["sent_at"] - modified_at))

    rows = run_job(spark, "capture_lag_quantiles", data, out).rows
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(group), max(group)) for key, group in lags.items()
    )
    for row in rows:
        sorted_lags = sorted(lags[row[:2]])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(
                bisect_left(sorted_lags, estimate) + 1,
                bisect_right(sorted_lags, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.updates) <= 0.005 * row.updates + 1
                for rank in ranks
            )


def test_refusal_model_outperforms_constant_baseline(spark, large, out):
    labeled_calls = [
        (call, parse_fields(call["response_body"]).get("success"))
        for call in large.tables["service_calls"]
    ]
    labeled_calls = [
        (call, not success)
        for call, success in labeled_calls
        if isinstance(success, bool)
    ]
    refusal_rate = mean(
        refused for call, refused in labeled_calls if call["called_at"] < START
    )
    rows = run_job(spark, "call_refusal_model", large, out).rows
    held_out = [
        (call["call_no"], refused)
        for call, refused in labeled_calls
        if call["called_at"] >= START
    ]
    assert sorted(row[:2] for row in rows) == sorted(held_out)

    def log_loss(predict):
        return mean(
            -math.log(predict(row) if row.is_refused else 1 - predict(row))
            for row in rows
        )

    (report,) = read_output(out, "report")
    assert report["model_loss"] == pytest.approx(log_loss(lambda row: row.risk))
    assert report["constant_loss"] == pytest.approx(log_loss(lambda _: refusal_rate))
    assert report["model_loss"] < 0.9 * report["constant_loss"]

    features_df = build_call_features(read_table(spark, large.path, "service_calls"))
    rescored = dict(
        score_calls(features_df, PipelineModel.load(f"{out}/model"))
        .select("call_no", "risk")
        .collect()
    )
    assert all(rescored[row.call_no] == row.risk for row in rows)


def test_held_out_responses_do_not_leak_into_risk_scores(
    spark, run_on_sample, sample, dataset, out
):
    rows = run_on_sample("call_refusal_model").rows
    assert mean(row.risk for row in rows if row.is_refused) > mean(
        row.risk for row in rows if not row.is_refused
    )

    refusal = {"response_body": '{"success":false}', "elapsed_ms": 1}
    calls = [
        call | refusal if call["called_at"] >= START else call
        for call in sample.tables["service_calls"]
    ]
    rerun = run_job(spark, "call_refusal_model", dataset(service_calls=calls), out)
    risks = {row.call_no: row.risk for row in rerun.rows}
    assert all(risks[row.call_no] == row.risk for row in rows)


def test_call_is_scored_without_training_history(spark, dataset, out):
    data = dataset(
        service_calls=[
            (1, NOON, "unheard_of", "not json", None, '{"success":true}', None)
        ]
    )
    (row,) = run_job(spark, "call_refusal_model", data, out).rows
    assert 0 < row.risk < 1


def test_link_model_outperforms_name_match_baseline_on_held_out_contacts(
    spark, large, out
):
    def get_name(contact):
        return get_field_text(contact, "firstname"), get_field_text(contact, "lastname")

    versions = source.group_history_by_record(
        large.tables, lambda row: not row["is_deleted"] and source.is_usable(row)
    )
    sources = {
        source_id: parse_fields(rows[-1]["record_json"])
        for source_id, rows in versions.items()
        if source_id.startswith("12x")
    }
    ids_by_name = group_by(sources, lambda source_id: get_name(sources[source_id]))
    stored = stored_records(large.tables)

    rows = run_job(spark, "contact_link_model", large, out).rows
    labels = {
        row["record_id"]: get_field_text(parse_fields(row["record_json"]), "cf_1163")
        for row in large.tables["target_records"]
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (row["record_id"], bool(labels[row["record_id"]]))
        for row in large.tables["target_records"]
        if row["module_name"] == "Contacts"
        if not labels[row["record_id"]]
        or (labels[row["record_id"]] in sources and row["record_no"] % 5 == 0)
    )
    assert all(
        0 <= row.score <= 1 if row.source_id else row.score is None for row in rows
    )

    held_out = [row for row in rows if row.is_held_out]
    model_accuracy = mean(row.source_id == labels[row.record_id] for row in held_out)
    baseline_accuracy = mean(
        ids_by_name[get_name(stored["Contacts", row.record_id])]
        == [labels[row.record_id]]
        for row in held_out
    )
    assert model_accuracy > max(baseline_accuracy, 0.95)
    (report,) = read_output(out, "report")
    assert (report["model_accuracy"], report["equal_names_accuracy"]) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )
    assert LogisticRegressionModel.load(f"{out}/model").numFeatures > 0


def test_held_out_labels_do_not_influence_links(
    spark, run_on_sample, sample, dataset, out
):
    rows = run_on_sample("contact_link_model").rows
    held_out = {row.record_id for row in rows if row.is_held_out}
    wrong_label = max(row.source_id or "" for row in rows)

    def relabel(row):
        return row | {
            "record_json": json.dumps(
                parse_fields(row["record_json"]) | {"cf_1163": wrong_label}
            )
        }

    records = [
        relabel(row) if row["record_id"] in held_out else row
        for row in sample.tables["target_records"]
    ]
    data = dataset(
        source_changes=sample.tables["source_changes"], target_records=records
    )
    assert sorted(run_job(spark, "contact_link_model", data, out).rows) == sorted(rows)


def test_no_link_is_proposed_without_training_labels(spark, dataset, out):
    contact = {"firstname": "Sam", "lastname": "Doe"}
    changes = [(1, "12x1", NOON, False, json.dumps(contact))]
    data = dataset(
        source_changes=changes, target_records=[make_record("12x7", **contact)]
    )
    assert list(map(tuple, run_job(spark, "contact_link_model", data, out).rows)) == [
        ("12x7", False, None, None)
    ]


def test_link_is_proposed_despite_duplicate_source_contacts(spark, dataset, out):
    def make_contact(name):
        phone_fields = dict.fromkeys(("phone", "mobile"), str(ord(name)) * 4)
        return (
            dict.fromkeys(("firstname", "lastname", "email", "birthday"), name * 6)
            | phone_fields
        )

    changes = [
        (seq, f"12x{seq}", NOON, False, json.dumps(make_contact(name)))
        for seq, name in enumerate("aabc")
    ]
    records = [
        make_record("12x11", cf_1163="12x2", **make_contact("b")),
        make_record("12x12", **make_contact("a")),
    ]
    (row,) = run_job(
        spark,
        "contact_link_model",
        dataset(source_changes=changes, target_records=records),
        out,
    ).rows
    assert row.source_id in ("12x0", "12x1")
