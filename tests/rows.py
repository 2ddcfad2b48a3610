"""Helpers for building test input rows. All names and ids in the tests are synthetic."""

import json
from datetime import datetime, timedelta

NOON = datetime(2020, 1, 28, 12)


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_record(record_id, module="Contacts", **fields):
    return int(record_id.split("x")[1]), record_id, module, NOON, json.dumps(fields)


def make_change(
    offset, operation, source_id, module="Contacts", seconds=None, **fields
):
    value = source_id if operation == "delete" else {"id": source_id, **fields}
    key = json.dumps({"operation": operation, "module": module})
    return (
        "first_topic",
        0,
        offset,
        timestamp_at(offset if seconds is None else seconds),
        key,
        json.dumps(value),
    )


def make_request(offset, topic, module="Contacts", value=None, seconds=None, **key):
    key = json.dumps({"module": module, "userID": "19x5", **key})
    return (
        topic,
        0,
        offset,
        timestamp_at(offset if seconds is None else seconds),
        key,
        json.dumps(value),
    )


def get(offset, field, lookup_value, module="Contacts", date=None):
    return make_request(
        offset,
        "get_topic",
        module,
        nameOrIdFieldName=field,
        nameOrId=lookup_value,
        date=date,
    )


def make_command(
    number, operation, module="Contacts", search_on=None, record_id=None, **element
):
    return number, "19x2", operation, module, json.dumps(element), search_on, record_id


def make_index_operation(number, operation, doc_id, document=None):
    return number, operation, None, doc_id, json.dumps(document)
