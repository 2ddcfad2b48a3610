"""Reference implementations of the write command and record query jobs."""

import re
from typing import NamedTuple

from tests.sequential.values import (
    parse_json_object,
    sort_by,
    get_field_text,
    parse_fields,
    flatten_populated_fields,
    modules,
    pick,
    filter_writable_fields,
    stored_records,
    text,
)

OPERATIONS = ("create", "upsert", "update", "revise", "delete")
SUCCESS_OUTCOMES = ("created", "updated", "deleted")


class CommandReplay(NamedTuple):
    """Replay result: the final records, the last command to write each field, and every command's outcome."""

    store: dict
    set_by: dict
    outcomes: list


def evaluate_command(tables, command, store):
    """Evaluate a command against ``store`` and return its outcome and target record reference."""
    operation = command["op_name"]
    module = command["element_type"]
    element = parse_json_object(command["element_json"])
    if operation not in OPERATIONS:
        return "unknown_operation", None
    if module not in modules(tables):
        return "unknown_module", None
    if operation != "delete" and element is None:
        return "bad_element", None
    matches = []
    if operation == "upsert":
        key_field = command["search_on"]
        key_value = get_field_text(
            filter_writable_fields(tables, module, element), key_field
        )
        if not key_value:
            return "bad_search", None
        matches = [
            ref
            for (record_module, ref), record in store.items()
            if record_module == module
            and get_field_text(record, key_field) == key_value
        ]
    if operation in ("create", "upsert"):
        outcomes = {
            0: ("created", f"new:{command['command_no']}"),
            1: ("updated", *matches[:1]),
        }
        return outcomes.get(len(matches), ("ambiguous", None))
    record_id = (
        command["record_id"] if operation == "delete" else get_field_text(element, "id")
    )
    if (module, record_id) not in store:
        return "unknown_id", None
    return "deleted" if operation == "delete" else "updated", record_id


def apply(tables, *operations, as_stored=False):
    store = stored_records(tables)
    snapshot = stored_records(tables)
    last_writers, created_refs, outcomes = {}, {}, []
    for command in sort_by(tables["write_commands"], "command_no"):
        operation = command["op_name"]
        module = command["element_type"]
        if operation not in operations:
            continue
        outcome, ref = evaluate_command(
            tables, command, snapshot if as_stored else store
        )
        outcomes.append((command["command_no"], outcome))
        if outcome == "deleted":
            del store[module, ref]
        elif outcome in SUCCESS_OUTCOMES:
            owner = (
                {"assigned_user_id": command["user_id"]}
                if operation == "create"
                else {}
            )
            payload = filter_writable_fields(
                tables, module, owner | parse_fields(command["element_json"])
            )
            if as_stored and outcome == "created":
                ref = created_refs.setdefault(
                    (
                        module,
                        command["search_on"],
                        get_field_text(payload, command["search_on"]),
                    ),
                    ref,
                )
            store[module, ref] = (
                payload
                if operation == "update"
                else store.get((module, ref), {}) | payload
            )
            last_writers.setdefault((module, ref), {}).update(
                dict.fromkeys(payload, command["command_no"])
            )
    return CommandReplay(store, last_writers, outcomes)


def _written_fields(tables, operation):
    store, last_writers, _ = apply(tables, operation)
    for (module, ref), field_writers in last_writers.items():
        yield from (
            (ref, name, module, text(value), field_writers.get(name))
            for name, value in store[module, ref].items()
        )


def record_create(tables):
    return [
        (command_no, name, module, value)
        for _, name, module, value, command_no in _written_fields(tables, "create")
    ]


def record_update(tables):
    return [row for row in _written_fields(tables, "update") if row[3] is not None]


def record_revise(tables):
    return _written_fields(tables, "revise")


def record_upsert(tables):
    store, last_writers, _ = apply(tables, "upsert", as_stored=True)
    return flatten_populated_fields({key: store[key] for key in last_writers})


def command_log_merge(tables):
    return flatten_populated_fields(
        apply(tables, "create", "update", "revise", "delete")[0]
    )


command_merge_stream = command_log_merge


def command_log_replay(tables):
    return flatten_populated_fields(apply(tables, *OPERATIONS)[0])


def invoke_operation(tables):
    store = stored_records(tables)
    for command in tables["write_commands"]:
        outcome, ref = evaluate_command(tables, command, store)
        yield command["command_no"], outcome, outcome in SUCCESS_OUTCOMES, (
            None if outcome == "created" else ref
        )


def record_query(tables):
    for row in tables["target_records"]:
        record = parse_fields(row["record_json"])
        or_conditions = (
            (get_field_text(record, "lastname") or "").startswith("O'"),
            re.fullmatch(
                r".*@mail.\.example", get_field_text(record, "email") or "", re.DOTALL
            ),
            get_field_text(record, "phone") == "+999 400 1000000",
        )
        if (
            row["module_name"] == "Contacts"
            and any(or_conditions)
            and get_field_text(record, "assigned_user_id") == "19x1"
        ):
            yield pick(row, "record_id", "created_at", "record_json")


def json_export(tables):
    for row in tables["target_records"]:
        is_parseable = parse_json_object(row["record_json"]) is not None
        json_values = (
            (row["record_json"], None) if is_parseable else (None, row["record_json"])
        )
        yield *(
            row.get(name)
            for name in (
                "record_no",
                "record_id",
                "module_name",
                "created_at",
                "origin",
            )
        ), *json_values
