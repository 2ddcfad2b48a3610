"""Pure Python helpers for strict JSON parsing, record IDs and timestamps."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

EPOCH = datetime(1970, 1, 1)
START = EPOCH + timedelta(seconds=1580083200)
SUBSCRIBED_MODULES = ("Contacts", "Accounts")
INVALID_JSON = object()


def parse(raw):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a member is named twice")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            raw, object_pairs_hook=reject_duplicate_keys, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def only(expected_type, value):
    return value if isinstance(value, expected_type) else None


def parse_json_object(raw):
    return only(dict, parse(raw))


def parse_fields(raw):
    return parse_json_object(raw) or {}


def to_compact_json(value, sort_keys=True):
    return json.dumps(
        value, ensure_ascii=False, separators=(",", ":"), sort_keys=sort_keys
    )


def text(value):
    return value if value is None or isinstance(value, str) else to_compact_json(value)


def get_field_text(record, field_name):
    return text(record.get(field_name)) if isinstance(record, dict) else None


def parse_timestamp(value, bare_date=False):
    time_pattern = r"( \d\d:\d\d:\d\d)" + ("?" if bare_date else "")
    if value is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d" + time_pattern, value, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def to_millis(duration):
    return duration // timedelta(milliseconds=1)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sort_by(rows, *columns):
    return sorted(rows, key=lambda row: pick(row, *columns))


def pick(row, *columns):
    return tuple(row[column] for column in columns)


def deduplicate_and_sort_messages(rows, *topics):
    messages_by_position = {
        pick(row, "topic", "partition_no", "offset_no"): row
        for row in rows
        if row["topic"] in topics
    }
    return sort_by(
        messages_by_position.values(), "sent_at", "topic", "partition_no", "offset_no"
    )


def modules(tables):
    return {row["module_name"]: row for row in tables["module_settings"]}


def key_fields(tables):
    return {
        name: row["key_fields"][0]
        for name, row in modules(tables).items()
        if row["key_fields"]
    }


def module_of(tables, record_id):
    prefix = record_id.split("x")[0]
    return next(
        (name for name, row in modules(tables).items() if row["id_prefix"] == prefix),
        None,
    )


def filter_writable_fields(tables, module, element):
    field_names = modules(tables)[module]["field_names"]
    return {
        name: value
        for name, value in element.items()
        if name in field_names and name != "id"
    }


def stored_records(tables):
    """Return the fields of each target record keyed by (module, ID), ordered by record number."""
    records = sort_by(tables["target_records"], "record_no")
    return {
        pick(row, "module_name", "record_id"): parse_fields(row["record_json"])
        for row in records
    }


def flatten_populated_fields(store, included_modules=None):
    return [
        (module, record_ref, name, text(value))
        for (module, record_ref), record in store.items()
        if included_modules is None or module in included_modules
        for name, value in record.items()
        if value is not None
    ]
