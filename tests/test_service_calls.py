"""Tests for user-defined operations and command delivery with a user-supplied client."""

import json
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, expr, lit

from syncline.functions.messages import LOG_ORDER
from syncline.operators.clients import ServiceClient
from syncline.operators.conversations import send_changes, send_commands, send_lookups
from syncline.operators.invoke import Operations, call_parameters, make_row_handler
from syncline.sources.polls import stream_polls
from syncline.sources.tables import read_table
from tests.rows import make_change, make_command, make_record
from tests.sequential.values import sort_by, group_by
from tests.support import (
    assert_matches_reference,
    simulate_crash_before_commit,
    run_job,
    write_rows,
)


def test_registered_operations_run_alongside_built_in_operations(spark, dataset, out):
    def count_records(commands_df, records_df):
        counts_df = records_df.groupBy("module_name").agg(
            count("*").cast("string").alias("outcome")
        )
        return commands_df.join(counts_df, "module_name").select(
            "command_no", "outcome", lit(True).alias("is_success")
        )

    def invert(operation, parameters):
        return f"{operation} {1 / json.loads(parameters['element'])['n']}"

    data = dataset(
        target_records=[make_record("12x1")],
        write_commands=[
            make_command(1, "count"),
            make_command(2, "invert", n=0),
            make_command(3, "invert", n=4, **{"sessionName": "made-up"}),
            make_command(4, "invert", "Nowhere", n=1),
            make_command(5, "revise", id="12x1"),
            make_command(6, "archive"),
        ],
    )
    operations = (
        Operations()
        .register("count", count_records)
        .register("invert", make_row_handler(invert))
    )
    assert sorted(
        map(
            tuple,
            run_job(spark, "invoke_operation", data, out, operations=operations).rows,
        )
    ) == [
        (1, "1", True, None),
        (2, "failed: ZeroDivisionError", False, None),
        (3, "invert 0.25", True, None),
        (4, "unknown_module", False, None),
        (5, "updated", True, "12x1"),
        (6, "unknown_operation", False, None),
    ]


def test_parameters_cannot_override_operation_or_session(spark, dataset):
    data = dataset(write_commands=[make_command(1, "delete", record_id="12x1")])
    commands_df = read_table(spark, data.path, "write_commands")
    # The session name is a dummy value.
    commands_df = commands_df.withColumn(
        "parameters",
        expr("map('operation', 'x', 'sessionName', 'made-up', 'note', 'n')"),
    )
    parameters = commands_df.select(call_parameters(commands_df)).first()[0]
    assert parameters == {
        "elementType": "Contacts",
        "element": "{}",
        "id": "12x1",
        "note": "n",
    }


def test_registration_controls_which_validations_apply(spark, dataset, out):
    operation_names = ["retrieve", "retrieve", "strict", "ping"]
    modules = ["Contacts", "Nowhere", "Contacts", None]
    data = dataset(
        write_commands=[
            (n, "19x2", operation_names[n], modules[n], None, None, "12x1")
            for n in range(4)
        ]
    )
    echo = make_row_handler(lambda _, parameters: parameters["id"])
    operations = (
        Operations()
        .register("retrieve", echo)
        .register("strict", echo, ["bad_element"])
    )
    rows = run_job(
        spark,
        "invoke_operation",
        data,
        out,
        operations=operations.register("ping", echo, []),
    ).rows
    assert [row.outcome for row in sorted(rows)] == [
        "12x1",
        "unknown_module",
        "bad_element",
        "12x1",
    ]


@pytest.mark.parametrize("wave_size", [10, 1_000])
def test_delivery_preserves_per_record_order_and_resumes_after_outage(
    wave_size, spark, dataset, out, service
):
    def deliver(*unreachable_ids):
        settings = service.client(unreachable_ids, refused=["29"]) | {
            "wave_size": wave_size
        }
        return {
            row.command_no: row
            for row in run_job(
                spark, "remote_command_delivery", data, out, **settings
            ).rows
        }

    revise_commands = [
        make_command(command_no, "revise", id=f"12x{command_no % 3}")
        for command_no in range(29)
    ]
    data = dataset(
        write_commands=[*revise_commands, make_command(29, "delete", record_id="12x2")]
    )

    outage_results = deliver("12")
    assert sorted(outage_results) == list(range(30))
    failures = {
        command_no: (row.failure, row.attempts)
        for command_no, row in outage_results.items()
        if row.failure
    }
    assert failures == {12: ("ConnectionError", 3)} | dict.fromkeys(
        range(15, 30, 3), ("held_back", 0)
    )

    final_results = deliver()
    assert [final_results[command_no].outcome for command_no in range(30)] == [
        "ok"
    ] * 29 + ["refused"]
    assert (final_results[12].attempts, final_results[29].error_code) == (
        4,
        "NO_RIGHTS",
    )
    received = [int(call["command_id"]) for call in service.calls()]
    assert all(
        [command_no for command_no in received if command_no % 3 == record_no]
        == list(range(record_no, 30, 3))
        for record_no in range(3)
    )


def test_dry_run_reports_every_command_and_writes_no_state(spark, odd, tmp_path):
    parameter_columns = {
        "elementType": "element_type",
        "element": "element_json",
        "searchOn": "search_on",
        "id": "record_id",
    }
    expected = {
        row["command_no"]: {
            name: row[column]
            for name, column in parameter_columns.items()
            if row[column] is not None
        }
        for row in odd.tables["write_commands"]
    }
    rows = run_job(spark, "remote_command_delivery", odd, tmp_path).rows
    assert {row.command_no: json.loads(row.parameters) for row in rows} == expected
    assert {(row.outcome, row.attempts, row.failure) for row in rows} == {
        ("not_sent", 0, None)
    }
    assert not any(tmp_path.iterdir())


def test_delivery_after_dry_run_sends_all_upserts_and_deletes_in_order(
    spark, dataset, out, service
):
    upserts = [
        make_command(2 * n, "upsert", search_on="phone", phone=n) for n in range(6)
    ]
    data = dataset(
        write_commands=upserts
        + [make_command(2 * n + 1, "delete", record_id=f"12x{n}") for n in range(6)]
    )
    run_job(spark, "remote_command_delivery", data, out)
    run_job(
        spark,
        "remote_command_delivery",
        data,
        out,
        whole_modules=True,
        **service.client(),
    )
    assert [(call["command_id"], call["user_id"]) for call in service.calls()] == [
        (str(n), "19x2") for n in range(12)
    ]


def test_failure_blocks_only_dependent_commands_when_target_is_mirrored(
    spark, dataset, out, service
):
    commands = [
        make_command(0, "upsert", search_on="phone", phone="1", email="moved"),
        make_command(1, "delete", record_id="12x1"),
        make_command(2, "upsert", search_on="email", email="moved"),
        make_command(3, "upsert", search_on="phone", phone="2"),
        make_command(4, "delete", record_id="12x2"),
        make_command(5, "create", phone="1"),
        make_command(6, "create", phone="3"),
    ]
    data = dataset(
        write_commands=commands,
        target_records=[make_record("12x1", phone="1"), make_record("12x2", phone="2")],
    )
    rows = run_job(
        spark,
        "remote_command_delivery",
        data,
        out,
        is_mirrored=True,
        **service.client(["0"]),
    ).rows
    assert sorted(row.command_no for row in rows if row.failure == "held_back") == [
        1,
        2,
        5,
    ]
    assert [
        call["command_id"] for call in service.calls() if call["operation"] != "create"
    ] == ["3", "4"]


def test_replica_command_delivery_is_ordered_per_record(
    spark, dataset, tmp_path, out, service
):
    changes = [
        make_change(n, "update" if n < 2 else "delete", f"12x{n % 2}") for n in range(4)
    ]
    data = dataset(
        change_messages=changes,
        target_records=[make_record(f"12x10{n}", cf_1163=f"12x{n}") for n in range(2)],
    )
    commands_dir = run_job(
        spark, "replica_commands", data, tmp_path / "commands"
    ).out_dir
    run_job(
        spark,
        "remote_command_delivery",
        data,
        out,
        replica_commands_dir=commands_dir,
        **service.client(["1"]),
    )
    received = [
        (call["operation"], call["parameters"].get("id"), call["user_id"])
        for call in service.calls()
    ]
    assert received == [("upsert", None, "19x1"), ("delete", "12x101", "19x1")]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_remote_replication_sends_each_command_once_and_in_order(
    tables, request, spark, dataset, out, service
):
    full_data = request.getfixturevalue(tables)
    messages = sort_by(full_data.tables["change_messages"], *LOG_ORDER)
    data = dataset(
        **full_data.tables | {"change_messages": messages[: len(messages) // 2]}
    )
    run_job(spark, "remote_replication", data, out, **service.client())
    simulate_crash_before_commit(out)
    write_rows(data.path, "change_messages", messages[len(messages) // 3 :])
    result = run_job(spark, "remote_replication", data, out, **service.client())

    assert_matches_reference("remote_replication", result, full_data)
    reported = {f"{row.partition_no}/{row.offset_no}": row for row in result.rows}
    received = [reported.pop(call["command_id"]) for call in service.calls()]
    assert not reported
    assert [call["parameters"].get("id") for call in service.calls()] == [
        row.target_id for row in received
    ]
    for rows in group_by(
        received, lambda row: (row.module_name, row.source_id)
    ).values():
        assert [row.send_no for row in rows] == list(range(1, len(rows) + 1))


def test_remote_replication_stops_at_unacknowledged_command_and_resumes_from_it(
    spark, dataset, out, service
):
    operations = ["update", "delete", "delete", "delete", "update"]
    changes = [
        make_change(offset, operation, "12x1")
        for offset, operation in enumerate(operations)
    ]
    data = dataset(change_messages=[*changes, make_change(9, "update", "12x2")])
    with pytest.raises(
        StreamingQueryException, match="1 commands got no usable response"
    ):
        run_job(
            spark,
            "remote_replication",
            data,
            out,
            **service.client(unreachable=["0/1"]),
        )
    assert sorted(call["command_id"] for call in service.calls()) == ["0/0", "0/9"]

    run_job(spark, "remote_replication", data, out, **service.client(refused=["0/1"]))
    resumed_calls = [
        (call["command_id"], call["parameters"].get("id"))
        for call in service.calls()[2:]
    ]
    assert resumed_calls == [("0/1", "new:12x1"), ("0/2", "new:12x1"), ("0/4", None)]


def test_executors_do_not_need_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (ServiceClient(print), send_commands, send_changes, send_lookups, stream_polls)
    )
    unpickle_script = "import pickle, sys; sys.modules['syncline'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
