"""Reference implementations of the service call, outbox, broker log and activity file jobs."""

import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from statistics import mean

from tests.sequential.values import (
    EPOCH,
    parse_json_object,
    sort_by,
    to_compact_json,
    get_field_text,
    parse_fields,
    group_by,
    deduplicate_and_sort_messages,
    only,
    pick,
)

LOGS = ("change_messages", "request_messages")
METRIC_FIELDS = (
    ("SmsInActivity", "SmsOutActivity"),
    ("CallInActivity", "CallOutActivity"),
    ("InternetTrafficActivity",),
)
ACTIVITY_FIELDS = (
    "SquareId",
    "TimeInterval",
    "CountryCode",
    *(name for names in METRIC_FIELDS for name in names),
)
USER_FIELDS = ("firstName", "lastName")


def _succeeded(call):
    return parse_fields(call["response_body"]).get("success") is True


def _parse_result(call, kind):
    return (
        only(kind, parse_fields(call["response_body"]).get("result"))
        if _succeeded(call)
        else None
    )


def _module(call):
    return get_field_text(parse_fields(call["request_key"]), "module")


def response_classify(tables):
    for call in tables["service_calls"]:
        body = parse_json_object(call["response_body"])
        call_no = call["call_no"]
        if body is None:
            yield call_no, (
                "no_response" if call["response_body"] is None else "unreadable"
            ), None, None, None
        elif body.get("success") is True:
            result = body.get("result")
            yield call_no, "ok", (
                len(result) if isinstance(result, list) else int(result is not None)
            ), None, None
        elif body.get("success") is False:
            error = body.get("error")
            message = (
                error if isinstance(error, str) else get_field_text(error, "message")
            )
            yield call_no, "refused", None, get_field_text(error, "code"), message
        else:
            yield call_no, "no_flag", None, None, None


def reply_routing(tables):
    for call in tables["service_calls"]:
        is_get = call["topic"] == "get_topic"
        result = _parse_result(call, list if is_get else dict)
        if result is None:
            error_message = (
                f"Error on: {_module(call) or ''}" if is_get else call["command_json"]
            )
            yield call["call_no"], 1, "error_topic", call[
                "request_key"
            ], None, error_message, None
            continue
        for reply_no, record in enumerate(result if is_get else [result], 1):
            reply = get_field_text(record, "id"), None, to_compact_json(record)
            yield call["call_no"], reply_no, "notify_topic", call["request_key"], *reply


def failed_write_redrive(tables):
    def parse_element(call):
        return parse_json_object(
            only(str, parse_fields(call["command_json"]).get("element"))
        )

    superseded_fields = set()
    for call in reversed(sort_by(tables["service_calls"], "call_no")):
        element, is_revise = parse_element(call), call["topic"] == "update_topic"
        if not is_revise and call["topic"] not in ("save_topic", "signed_topic"):
            continue
        if _parse_result(call, dict) is not None:
            superseded_fields |= {
                (get_field_text(element, "id"), name)
                for name in element or ()
                if is_revise
            }
            continue
        payload = {
            name: value
            for name, value in (element or {}).items()
            if name not in ("id", "assigned_user_id", "element_type")
            if not (
                is_revise and (get_field_text(element, "id"), name) in superseded_fields
            )
        }
        if (
            parse_json_object(call["request_key"]) is None
            or element is None
            or (is_revise and not get_field_text(element, "id"))
        ):
            yield call["call_no"], "unreadable", None, None, None, None
        elif (
            not is_revise
            and parse_fields(call["response_body"]).get("success") is not False
        ):
            yield call["call_no"], "in_doubt", None, None, None, None
        elif is_revise and not payload:
            yield call["call_no"], "superseded", None, None, None, None
        else:
            payload |= {"id": element["id"]} if is_revise else {}
            yield call["call_no"], "resend", call["topic"], call["request_key"], len(
                payload
            ), to_compact_json(payload)


def _tickets(tables):
    for call in sort_by(tables["service_calls"], "call_no"):
        is_order = _module(call) in ("orderTickets", "orderAbbonamenti")
        if (
            is_order
            and call["topic"] in ("save_topic", "signed_topic")
            and _parse_result(call, dict) is not None
        ):
            yield call["call_no"], _parse_result(call, dict)


def ticket_fanout(tables):
    for call_no, ticket in _tickets(tables):
        yield call_no, "ticket_access_information", get_field_text(
            ticket, "barcode"
        ), get_field_text(ticket, "id"), to_compact_json(ticket)


def ticket_access_stream(tables):
    for barcode, tickets in group_by(
        _tickets(tables), lambda entry: get_field_text(entry[1], "barcode")
    ).items():
        if barcode:
            call_no, ticket = tickets[-1]
            field_values = (
                get_field_text(ticket, name)
                for name in ("id", "event_id", "holder", "status")
            )
            yield barcode, call_no, *field_values, len(tickets)


def service_error_report(tables):
    def get_group_key(call):
        return call["called_at"].date(), call["topic"], _module(call) or ""

    for key, calls in group_by(tables["service_calls"], get_group_key).items():
        error_codes = [
            get_field_text(parse_fields(call["response_body"]).get("error"), "code")
            for call in calls
            if not _succeeded(call)
        ]
        counts = Counter(code for code in error_codes if code is not None)
        top_error_code = min(
            counts, key=lambda code: (-counts[code], code), default=None
        )
        latencies = [
            call["elapsed_ms"] for call in calls if call["elapsed_ms"] is not None
        ]
        latency_stats = (mean(latencies), max(latencies)) if latencies else (None, None)
        yield *key, len(calls), len(error_codes), len(error_codes) / len(
            calls
        ), top_error_code, *latency_stats


def message_defaults(tables):
    defaults = {
        "topic": "simple_topic",
        "msg_key": "default_key",
        "msg_value": "default_value",
    }
    for row in tables["outbox_messages"]:
        filled_values = (
            default if row[name] is None else row[name]
            for name, default in defaults.items()
        )
        yield row["message_no"], *filled_values, (
            "empty_topic" if row["topic"] == "" else None
        )


def topic_publish(tables):
    return [row[:-1] for row in message_defaults(tables) if row[-1] is None]


def murmur2(data):
    multiplier = 0x5BD1E995
    digest = 0x9747B28C ^ len(data)
    aligned_length = len(data) // 4 * 4
    for start in range(0, aligned_length, 4):
        word = int.from_bytes(data[start : start + 4], "little") * multiplier % 2**32
        digest = (digest * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if data[aligned_length:]:
        digest = (
            (digest ^ int.from_bytes(data[aligned_length:], "little"))
            * multiplier
            % 2**32
        )
    digest = (digest ^ digest >> 13) * multiplier % 2**32
    return digest ^ digest >> 15


def topic_append_stream(tables):
    last_offsets = {
        pick(row, "topic", "partition_no"): row["offset_no"]
        for row in sort_by(tables["change_messages"], "offset_no")
    }
    for message_no, topic, key, value in sorted(topic_publish(tables)):
        partition = murmur2(key.encode()) % 2**31 % 3
        last_offsets[topic, partition] = last_offsets.get((topic, partition), -1) + 1
        yield message_no, topic, partition, last_offsets[topic, partition], key, value


def topic_scan(tables):
    for log in LOGS:
        for row in deduplicate_and_sort_messages(
            tables[log], "simple_topic", "first_topic", "get_topic", "save_topic"
        ):
            yield log, *pick(
                row,
                "topic",
                "partition_no",
                "offset_no",
                "sent_at",
                "msg_key",
                "msg_value",
            )


def message_trace(tables):
    for log, topic, partition, offset, _, key, value in topic_scan(tables):
        key = (
            "null"
            if key is None
            else re.sub(r'("sessionID" *: *")[^"]*', r"\1***", key)
        )
        line = f"Topic - {topic}, Partition - {partition}, Key: {key}, Value: {'null' if value is None else value}"
        yield log, topic, partition, offset, line.replace("\r", " ").replace("\n", " ")


def topic_trace_stream(tables):
    return message_trace(tables)


def partition_audit(tables):
    for log in LOGS:
        for (topic, partition), rows in group_by(
            tables[log], lambda row: pick(row, "topic", "partition_no")
        ).items():
            messages = sort_by(deduplicate_and_sort_messages(rows, topic), "offset_no")
            gaps = [
                current["offset_no"] - previous["offset_no"] - 1
                for previous, current in pairwise(messages)
            ]
            out_of_order_count = sum(
                current["sent_at"] < previous["sent_at"]
                for previous, current in pairwise(messages)
            )
            stats = (
                len(messages),
                len(rows) - len(messages),
                messages[0]["offset_no"],
                messages[-1]["offset_no"],
            )
            topic_share = len(messages) / len(
                deduplicate_and_sort_messages(tables[log], topic)
            )
            yield log, topic, partition, *stats, sum(gaps), max(
                gaps, default=0
            ), out_of_order_count, topic_share


def _parse_activity(row):
    content = parse_json_object(row["file_text"])
    if content is None or not isinstance(user := content.get("user"), dict | None):
        return None
    values = [*map(content.get, ACTIVITY_FIELDS), *map((user or {}).get, USER_FIELDS)]
    if any(isinstance(value, dict | list) for value in values):
        return None
    user_names = (
        None
        if user is None
        else {name: get_field_text(user, name) for name in USER_FIELDS}
    )
    return {name: get_field_text(content, name) for name in ACTIVITY_FIELDS} | {
        "user": user_names
    }


def scan_folder(tables):
    for row in tables["activity_files"]:
        activity = _parse_activity(row) or {}
        user_names = map((activity.get("user") or {}).get, USER_FIELDS)
        yield row["file_name"], bool(activity), *map(
            activity.get, ACTIVITY_FIELDS
        ), *user_names


def feed_folder(tables):
    for row in tables["activity_files"]:
        if activity := _parse_activity(row):
            yield row["file_name"], "simple_topic", "mykey", to_compact_json(
                activity, sort_keys=False
            )


def activity_rollup_stream(tables):
    def get_group_key(activity):
        return (
            activity["SquareId"],
            (EPOCH + timedelta(milliseconds=int(activity["TimeInterval"]))).date(),
        )

    def parse_metric(value):
        return (
            float(value)
            if re.fullmatch(r"[0-9]{1,15}(\.[0-9]+)?", value or "")
            else 0.0
        )

    parsed = filter(None, map(_parse_activity, tables["activity_files"]))
    timestamped = (
        record
        for record in parsed
        if re.fullmatch("[0-9]{1,13}", record["TimeInterval"] or "")
    )
    samples = (record for record in timestamped if record["SquareId"])
    for key, group in group_by(samples, get_group_key).items():
        yield *key, len(group), *(
            sum(parse_metric(record[name]) for record in group for name in names)
            for names in METRIC_FIELDS
        )
