"""Test calls with no definitive outcome: error pages, truncated bodies, connection failures and killed tasks."""

import json
from collections import Counter
from contextlib import contextmanager, nullcontext

import pytest
from pyarrow.fs import SubTreeFileSystem
from pyspark.errors import StreamingQueryException

from syncline.operators import clients
from syncline.operators.clients import ServiceClient, parse_response
from syncline.operators.conversations import send_each
from syncline.sources.call_logs import CallLog
from tests.rows import make_change, make_command
from tests.sequential.messaging import response_classify
from tests.services import TRUNCATED_BODY, BAD_GATEWAY_BODY, success_response
from tests.support import read_output, collect_row_counts, run_job, write_rows


@pytest.fixture
def deliver(spark, out):
    def run(data, client, **settings):
        rows = run_job(
            spark,
            "remote_command_delivery",
            data,
            out,
            connections=1,
            **client,
            **settings,
        ).rows
        return {row.command_no: row for row in rows}

    return run


def send_creates(spark, size, journal_dir, **client_options):
    """Send ``size`` create commands in a single task and return the responses in order."""
    columns = (
        "string(id) AS command_id",
        "'create' AS op_name",
        "map('element', '{}') AS parameters",
        "'' AS user_id",
    )
    creates_df = spark.range(size).selectExpr("id", *columns)
    schema = "response_body string, failure string"
    return (
        ServiceClient(**client_options, connections=1)
        .run(creates_df, ["id"], ["id"], send_each, schema, journal_dir.as_uri())
        .collect()
    )


def test_tasks_and_jobs_classify_responses_consistently(odd, sample):
    for tables in odd.tables, sample.tables:
        outcomes = [
            parse_response(call["response_body"])[0] for call in tables["service_calls"]
        ]
        assert outcomes == [row[1] for row in response_classify(tables)]


def test_commands_are_retried_only_when_safe(dataset, service, deliver):
    busy_body = json.dumps({"success": False, "error": {"code": "TRY_LATER"}})
    success_body = success_response({"id": "12x9"})
    revises = [make_command(number, "revise", id=f"12x{number}") for number in range(4)]
    data = dataset(
        write_commands=[
            *revises,
            make_command(4, "create"),
            make_command(5, "create"),
            make_command(6, "create"),
        ]
    )
    bodies = [
        BAD_GATEWAY_BODY,
        TRUNCATED_BODY,
        None,
        '{"success":"true"}',
        BAD_GATEWAY_BODY,
        busy_body,
        None,
    ]
    client = service.client(
        answers={
            str(number): [body, success_body] for number, body in enumerate(bodies)
        }
    )
    results = deliver(data, client, busy_codes=["TRY_LATER"])
    assert [
        (row.attempts, row.outcome, row.is_in_doubt)
        for _, row in sorted(results.items())
    ] == [
        *[(2, "ok", False)] * 4,
        (1, "unreadable", True),
        (2, "ok", False),
        (1, "no_response", True),
    ]


def test_gateway_outage_neither_loses_commands_nor_resends_acknowledged_ones(
    dataset, out, service, deliver
):
    commands = [
        (
            make_command(n, "revise", id=f"12x{n % 20}")
            if n % 2
            else make_command(n, "create")
        )
        for n in range(200)
    ]
    data = dataset(write_commands=commands)
    outage_responses = dict.fromkeys(map(str, range(50, 200)), BAD_GATEWAY_BODY)
    outage_results = deliver(
        data, service.client(answers=outage_responses), trip_after=4
    )
    assert [
        number for number, row in sorted(outage_results.items()) if row.attempts
    ] == [*range(54), 55, 57, 59]
    assert {row.failure for number, row in outage_results.items() if number >= 60} == {
        "circuit_open",
        "held_back",
    }
    assert sorted(row["command_no"] for row in read_output(out, "in_doubt")) == [50, 52]

    n_before = len(service.ids())
    deliver(data, service.client())
    assert service.ids()[n_before:] == [
        str(number) for number in range(51, 200) if number != 52
    ]

    n_before = len(service.ids())
    final_results = deliver(
        data, service.client(), were_applied=[50], were_lost=[52, 4]
    )
    assert service.ids()[n_before:] == ["52"] and not read_output(out, "in_doubt")
    assert Counter(row.outcome for row in final_results.values()) == {
        "ok": 199,
        "confirmed": 1,
    }


def test_successful_probe_closes_circuit_breaker(dataset, service, deliver):
    data = dataset(
        write_commands=[
            make_command(number, "revise", id=f"12x{number}") for number in range(9)
        ]
    )
    results = deliver(
        data,
        service.client(answers=dict.fromkeys("012", BAD_GATEWAY_BODY)),
        trip_after=2,
    )
    assert [row.outcome for _, row in sorted(results.items())] == ["unreadable"] * 3 + [
        "ok"
    ] * 6


def test_unsent_create_is_not_in_doubt(dataset, service, deliver):
    def refuse_connection(*_):
        raise ConnectionRefusedError

    def fail_to_log_in():
        raise TimeoutError

    data = dataset(write_commands=[make_command(1, "create")])
    for connect in fail_to_log_in, lambda: nullcontext(refuse_connection):
        assert not deliver(data, {"connect": connect, "pause_seconds": 0})[
            1
        ].is_in_doubt
    assert deliver(data, service.client())[1].outcome == "ok"


def test_in_doubt_create_blocks_potentially_matching_upsert(dataset, service, deliver):
    data = dataset(
        write_commands=[
            make_command(1, "create", phone="1"),
            make_command(2, "upsert", search_on="phone", phone="1"),
        ]
    )
    deliver(data, service.client(answers={"1": TRUNCATED_BODY}), is_mirrored=True)
    assert deliver(data, service.client(), is_mirrored=True)[2].failure == "held_back"
    deliver(data, service.client(), is_mirrored=True, were_applied=[1])
    assert service.ids() == ["1", "2"]


def test_killed_task_leaves_one_create_in_doubt_without_duplicates(
    dataset, service, deliver
):
    data = dataset(
        write_commands=[make_command(number, "create") for number in range(250)]
    )
    with pytest.raises(Exception, match="Python worker exited"):
        deliver(data, service.client(fatal=["130"]))
    results = deliver(data, service.client())
    assert service.ids() == list(map(str, range(250)))
    assert {
        number: row.failure for number, row in results.items() if row.outcome != "ok"
    } == {130: "interrupted"}


def test_recomputed_task_replays_responses_from_journal(spark, service, tmp_path):
    columns = (
        "string(id) AS command_id",
        "'create' AS op_name",
        "map('element', '{}') AS parameters",
        "'' AS user_id",
    )
    creates_df = spark.range(300).selectExpr(*columns)
    key_columns = ["command_id"]
    client = ServiceClient(**service.client(), connections=2)
    journal_uri = (tmp_path / "journal").as_uri()
    responses_df = client.run(
        creates_df,
        key_columns,
        key_columns,
        send_each,
        "command_id string, response_body string",
        journal_uri,
    )
    assert (
        collect_row_counts(responses_df.select("*"))
        == collect_row_counts(responses_df.select("*"))
        and len(service.ids()) == 300
    )


def test_create_appends_to_journal_without_rewriting_it(spark, tmp_path):
    @contextmanager
    def connect():
        """Keep the journal file open and respond to each call with the command IDs appended since the last call."""
        with next(tmp_path.rglob("*.json")).open() as file:
            yield lambda _: json.dumps(
                {
                    "success": True,
                    "result": [json.loads(line)["command_id"] for line in file],
                }
            )

    appended_ids = [
        json.loads(row.response_body)["result"]
        for row in send_creates(spark, 50, tmp_path, connect=connect)
    ]
    assert appended_ids == [
        ["0"],
        *([str(number - 1), str(number)] for number in range(1, 50)),
    ]


def test_journal_is_complete_on_filesystem_without_append_support(
    spark, service, tmp_path, monkeypatch
):
    monkeypatch.setattr(clients, "LocalFileSystem", SubTreeFileSystem)
    first, second = (
        send_creates(spark, 250, tmp_path / "journal", **service.client())
        for _ in range(2)
    )
    assert first == second and service.ids() == list(map(str, range(250)))


def test_truncated_journal_response_leaves_create_in_doubt(spark, service, tmp_path):
    send_creates(spark, 3, tmp_path / "journal", **service.client())
    # Truncate the journal to simulate a crash mid-write.
    (file,) = tmp_path.rglob("*.json")
    file.write_text(file.read_text()[:-20])
    responses = send_creates(spark, 4, tmp_path / "journal", **service.client())
    assert [row.failure for row in responses] == [
        None,
        None,
        "interrupted",
        None,
    ] and service.ids() == list("0123")


def test_recovery_uses_only_fully_written_responses(spark, tmp_path):
    in_doubt_entry = {
        "attempts": 1,
        "response_body": None,
        "failure": "interrupted",
        "is_in_doubt": True,
    }
    response_entry = {
        "attempts": 1,
        "response_body": success_response({}),
        "failure": None,
        "is_in_doubt": False,
    }
    task_dir = tmp_path / "_journal/1-a/task-0"
    length = len(json.dumps({"command_id": "000"} | response_entry))
    task_dir.mkdir(parents=True)
    # Write synthetic journals truncated at every offset of the response entry.
    for offset in range(length + 1):
        before, after = (
            json.dumps({"command_id": f"{offset:03}"} | entry)
            for entry in (in_doubt_entry, response_entry)
        )
        (task_dir / f"{offset}.json").write_text(f"{before}\n{after[:offset]}")
    log = CallLog(spark, str(tmp_path))
    log.recover()
    recovered = log.rows().orderBy("command_id").select(*response_entry).collect()
    assert [row.asDict() for row in recovered] == [
        *[in_doubt_entry] * length,
        response_entry,
    ]


def test_single_connection_per_module_requires_opt_in(dataset, service, deliver):
    with pytest.raises(ValueError, match="would have to share one connection"):
        deliver(
            dataset(
                write_commands=[make_command(1, "upsert", search_on="phone", phone="1")]
            ),
            service.client(),
        )
    assert not service.calls()


def test_replication_blocks_record_on_error_page_and_retries_on_restart(
    spark, dataset, out, service
):
    data = dataset(
        change_messages=[
            make_change(offset, "update", f"12x{offset % 3}") for offset in range(9)
        ]
    )
    client = service.client(answers={"0/3": BAD_GATEWAY_BODY, "0/4": TRUNCATED_BODY})
    with pytest.raises(
        StreamingQueryException, match="2 commands got no usable response"
    ):
        run_job(spark, "remote_replication", data, out, attempts=1, **client)
    assert sorted(service.ids()) == [f"0/{offset}" for offset in (0, 1, 2, 3, 4, 5, 8)]
    assert (
        len(
            run_job(
                spark,
                "remote_replication",
                data,
                out,
                connections=1,
                **service.client(),
            ).rows
        )
        == 9
    )
    assert service.ids()[7:] == ["0/3", "0/6", "0/4", "0/7"]


def test_acknowledgement_without_id_is_accepted_and_id_is_looked_up(
    spark, dataset, out, service
):
    data = dataset(
        change_messages=[
            make_change(0, "update", "12x1"),
            make_change(1, "update", "12x2"),
        ]
    )
    run_job(
        spark,
        "remote_replication",
        data,
        out,
        **service.client(answers={"upsert": success_response(None)}),
    )
    write_rows(
        data.path,
        "change_messages",
        [make_change(n, "delete", f"12x{1 + n % 2}") for n in range(2, 6)],
    )
    with pytest.raises(
        StreamingQueryException, match="1 commands got no usable response"
    ):
        run_job(
            spark,
            "remote_replication",
            data,
            out,
            **service.client(refused=["0/2/lookup"]),
        )
    run_job(
        spark,
        "remote_replication",
        data,
        out,
        **service.client(answers={"12x1": success_response([{"id": "12x77"}])}),
    )
    assert sorted(service.ids()) == [
        "0/0",
        "0/1",
        "0/2",
        "0/2/lookup",
        "0/2/lookup",
        "0/3/lookup",
    ]
    assert service.deleted() == ["12x77"]
