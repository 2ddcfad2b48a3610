"""Tests for serving requests with a user-supplied client. All session IDs are dummy values."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from syncline.functions.messages import LOG_ORDER
from tests.rows import get, make_request
from tests.sequential.requests import read_requests, remote_replies
from tests.sequential.values import sort_by, get_field_text
from tests.services import BAD_GATEWAY_BODY, success_response
from tests.support import (
    assert_result,
    simulate_crash_before_commit,
    read_output,
    run_job,
    write_rows,
)


def command_id(row):
    return "{topic}/{partition_no}/{offset_no}".format_map(row)


def test_valid_requests_are_sent_once_and_in_order_across_restart_and_crash(
    spark, odd, dataset, out, service
):
    requests = list(read_requests(odd.tables))
    bodies = [call["response_body"] for call in odd.tables["service_calls"]]
    responses = {
        command_id(row): bodies[i % len(bodies)] for i, row in enumerate(requests)
    }
    settings = service.client(answers=responses) | {"attempts": 1}
    messages = sort_by(odd.tables["request_messages"], *LOG_ORDER)
    data = dataset(request_messages=messages[: len(messages) // 2])
    run_job(spark, "remote_request_stream", data, out, **settings)
    simulate_crash_before_commit(out)
    write_rows(data.path, "request_messages", messages[len(messages) // 3 :])
    result = run_job(spark, "remote_request_stream", data, out, **settings)

    assert_result(
        "remote_request_stream",
        result,
        remote_replies(odd.tables, lambda row: responses[command_id(row)]),
    )
    valid_requests = [row for row in requests if not row["reason"]]
    received_ids = service.ids()
    assert Counter(received_ids) == Counter(map(command_id, valid_requests))
    last_write_index = {}
    for row in valid_requests:
        record_key = (
            row["nameOrId"]
            if row["kind"] == "get"
            else get_field_text(row["value"], "id")
        )
        assert received_ids.index(command_id(row)) > last_write_index.get(
            record_key, -1
        )
        if row["kind"] != "get" and record_key is not None:
            last_write_index[record_key] = received_ids.index(command_id(row))


def test_get_request_sends_one_query_with_its_own_session(spark, dataset, out, service):
    dated_request = make_request(
        1,
        "get_topic",
        "orderTickets",
        nameOrIdFieldName="holder",
        nameOrId="O'Neil",
        date="2020-01-28",
    )
    session_request = make_request(
        2, "get_topic", nameOrIdFieldName="phone", nameOrId="100%", sessionID="made-up"
    )
    data = dataset(
        request_messages=[dated_request, session_request, get(3, "no such field", "x")]
    )
    run_job(
        spark, "remote_request_stream", data, out, connections=1, **service.client()
    )
    assert [
        (call["parameters"]["query"], call["session_id"]) for call in service.calls()
    ] == [
        (
            "select * from cbElencoTitoli where (id = 'O''Neil' or holder = 'O''Neil') and createdtime = '2020-01-28';",
            None,
        ),
        ("select * from Contacts where (id = '100%' or phone = '100%');", "made-up"),
    ]


def test_in_doubt_creates_are_recorded_and_never_retried(spark, dataset, out, service):
    data = dataset(
        request_messages=[
            make_request(offset, "save_topic", "orderTickets", {})
            for offset in range(5)
        ]
    )
    client_options = {
        "answers": {
            "save_topic/0/1": BAD_GATEWAY_BODY,
            "save_topic/0/4": success_response({"barcode": "B4"}),
        }
    }
    client_options["refused"] = ["save_topic/0/2"]
    with pytest.raises(StreamingQueryException):
        crash_settings = service.client(fatal=["save_topic/0/3"], **client_options)
        run_job(
            spark, "remote_request_stream", data, out, connections=1, **crash_settings
        )
    rows = run_job(
        spark, "remote_request_stream", data, out, **service.client(**client_options)
    ).rows

    assert service.ids() == [f"save_topic/0/{offset}" for offset in range(5)]
    in_doubt_failures = {
        row["offset_no"]: row["failure"] for row in read_output(out, "in_doubt")
    }
    assert in_doubt_failures == {1: "unreadable", 3: "interrupted"}
    errors = {
        row.offset_no: json.loads(row.out_value)["elementType"]
        for row in rows
        if row.out_topic == "error_topic"
    }
    assert errors == dict.fromkeys([1, 2, 3], "Ticket")
    assert {
        row.offset_no: row.out_key for row in rows if row.out_topic.startswith("ticket")
    } == {0: None, 4: "B4"}
