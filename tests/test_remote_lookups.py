"""Tests for deleting replicas whose IDs must be looked up in the remote service."""

import tracemalloc
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from syncline.operators.clients import ServiceClient
from syncline.operators.conversations import send_lookups
from tests.rows import make_change, make_record
from tests.services import BAD_GATEWAY_BODY, success_response
from tests.support import run_job, write_rows


def found(*ids):
    return success_response([{"id": record_id} for record_id in ids])


@pytest.fixture
def run_deletes(spark, out, service):
    def run(data, **client_options):
        rows = run_job(
            spark,
            "remote_lookup_delete",
            data,
            out,
            attempts=1,
            **service.client(**client_options),
        ).rows
        return {
            row.offset_no: (row.run_no, row.lookup_failure, row.deleted_id)
            for row in rows
        }

    return run


def profile_lookup_memory(spark, num_keys, response_body, journal_dir):
    """Look up ``num_keys`` keys in one task and return its ``found`` count and ``peak`` Python memory in bytes."""

    def measure_lookups(call, keys):
        num_found = sum("target_id" in row for row in send_lookups(call, keys))
        yield {"found": num_found, "peak": tracemalloc.get_traced_memory()[1]}

    def with_memory_tracing(func):
        def wrapper(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
            finally:
                tracemalloc.stop()

        return wrapper

    string_exprs = (
        f"string(id) AS {name}"
        for name in ("module_name", "source_id", "search_on", "sent_user")
    )
    keys_df = spark.range(num_keys).selectExpr("id", "1 AS wanted", *string_exprs)
    client = ServiceClient(lambda: nullcontext(lambda _: response_body), connections=1)
    original_map_in_arrow = type(keys_df).mapInArrow
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(keys_df),
            "mapInArrow",
            lambda df, func, schema: original_map_in_arrow(
                df, with_memory_tracing(func), schema
            ),
        )
        (result,) = client.run(
            keys_df,
            ["id"],
            ["id"],
            measure_lookups,
            "found int, peak bigint",
            journal_dir.as_uri(),
        ).collect()
    return result


def test_task_keeps_few_keys_in_memory(spark, tmp_path):
    result = profile_lookup_memory(spark, 12_000, found("12x1"), tmp_path)
    assert result.found == 12_000 and result.peak < 2 << 20


def test_rerun_task_keeps_few_journaled_responses_in_memory(spark, tmp_path):
    profile_lookup_memory(
        spark,
        2_000,
        success_response([{"id": "12x1", "description": "x" * 10_000}]),
        tmp_path,
    )
    rerun = profile_lookup_memory(spark, 2_000, found(), tmp_path)
    assert rerun.found == 2_000 and rerun.peak < 4 << 20


def test_failed_lookup_is_not_treated_as_no_match(dataset, service, run_deletes):
    # A synthetic query injection attempt.
    injection_id = "x' or id != '"
    keys = ["12x1", "12x1", "12x1", "12x2", "12x3", "12x4", injection_id]
    data = dataset(
        change_messages=[
            make_change(offset, "delete", key) for offset, key in enumerate(keys)
        ]
        * 2
    )
    responses = {
        "12x1": found("12x11", "12x12"),
        "12x2": BAD_GATEWAY_BODY,
        "12x3": success_response(None),
    }
    first_run = run_deletes(data, answers=responses, refused=["lookup/Contacts/12x4"])
    completed = {
        0: (1, None, "12x11"),
        1: (1, None, "12x12"),
        2: (1, None, None),
        6: (1, None, None),
    }
    assert first_run == completed | {
        3: (None, "unreadable", None),
        4: (None, "bad_result", None),
        5: (None, "refused", None),
    }
    sent_parameters = [call["parameters"] for call in service.calls()]
    assert {
        "elementType": "Contacts",
        "searchOn": "cf_1163",
        "value": injection_id,
    } in sent_parameters

    second_run = run_deletes(
        data, answers={"12x2": found("12x21"), "12x3": found("12x31")}
    )
    assert second_run == completed | {
        3: (2, "unreadable", "12x21"),
        4: (2, "bad_result", "12x31"),
        5: (2, "refused", None),
    }
    assert (
        sorted(service.deleted()) == ["12x11", "12x12", "12x21", "12x31"]
        and len(service.calls()) == 5 + 3 + 4
    )


def test_delete_keeps_its_target_id_across_crash_and_outage(
    dataset, service, run_deletes
):
    data = dataset(change_messages=[make_change(0, "delete", "12x1")])
    with pytest.raises(Exception, match="Python worker exited"):
        run_deletes(data, answers={"12x1": found("12x11", "12x12")}, fatal=["0/0"])
    write_rows(data.path, "change_messages", [make_change(1, "delete", "12x1")])
    remaining_matches = {"12x1": found("12x12")}
    assert run_deletes(
        data, answers=remaining_matches | {"delete": BAD_GATEWAY_BODY}
    ) == dict.fromkeys([0, 1], (None, None, None))
    assert run_deletes(data, answers=remaining_matches) == {
        0: (3, None, "12x11"),
        1: (None, None, None),
    }
    assert run_deletes(data, answers=remaining_matches)[1] == (4, None, "12x12")
    assert service.deleted() == ["12x11"] * 3 + ["12x12"]


def test_replication_with_remote_lookups_deletes_externally_created_records(
    spark, dataset, out, service
):
    def replicate(responses):
        return run_job(
            spark,
            "remote_replication",
            data,
            out,
            asks_service=True,
            **service.client(answers=responses),
        )

    operations = "update", "delete", "update", "delete", "delete"
    changes = [
        make_change(offset, operation, "12x1")
        for offset, operation in enumerate(operations)
    ]
    changes += [
        make_change(5, "delete", "12x2"),
        make_change(6, "update", "12x2"),
        make_change(7, "update", "12x3"),
    ]
    data = dataset(
        change_messages=changes, target_records=[make_record("12x99", cf_1163="12x1")]
    )
    with pytest.raises(
        StreamingQueryException, match="2 commands got no usable response"
    ):
        replicate(
            {"12x1": found("12x11"), "12x2": BAD_GATEWAY_BODY, "0/2": BAD_GATEWAY_BODY}
        )
    assert service.deleted() == ["12x11"] and "0/6" not in service.ids()

    rows = replicate({"12x1": found("12x66"), "12x2": found("12x21")}).rows
    assert {row.offset_no: row.target_id for row in rows if row.target_id} == {
        1: "12x11",
        3: "new:12x1",
        5: "12x21",
    }
    assert (
        sorted(service.deleted()) == ["12x11", "12x21", "new:12x1"] and len(rows) == 7
    )
