"""Sequential reference implementations for the jobs that read the source journal and sync responses."""

import re
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

from tests.sequential.values import (
    EPOCH,
    START,
    SUBSCRIBED_MODULES,
    parse_json_object,
    sort_by,
    to_compact_json,
    get_field_text,
    parse_fields,
    group_by,
    module_of,
    modules,
    only,
    pick,
)


def op_name(row):
    return "delete" if row["is_deleted"] else "update"


def is_usable(row):
    return row["is_deleted"] or parse_json_object(row["record_json"]) is not None


def group_history_by_record(tables, predicate=lambda row: True):
    return group_by(
        filter(predicate, sort_by(tables["source_changes"], "seq")),
        lambda row: row["record_id"],
    )


def current_records(tables):
    latest_rows = {
        record_id: rows[-1]
        for record_id, rows in group_history_by_record(tables).items()
    }
    return {
        record_id: row
        for record_id, row in latest_rows.items()
        if is_usable(row) and not row["is_deleted"]
    }


def change_key(operation, module):
    return to_compact_json({"operation": operation, "module": module}, sort_keys=False)


def _journal_messages(tables):
    for row in tables["source_changes"]:
        module = module_of(tables, row["record_id"])
        if module in SUBSCRIBED_MODULES and is_usable(row):
            value = (
                to_compact_json(row["record_id"])
                if row["is_deleted"]
                else row["record_json"]
            )
            yield row, ("first_topic", change_key(op_name(row), module), value)


def capture_stream(tables):
    for row, message in _journal_messages(tables):
        if row["modified_at"] > START:
            yield row["seq"], row["record_id"], *message


def message_encode(tables):
    return [(row["seq"], *message) for row, message in _journal_messages(tables)]


def module_resolve(tables):
    rows = (
        (row, module_of(tables, row["record_id"])) for row in tables["source_changes"]
    )
    return [
        (row["seq"], row["record_id"], module, op_name(row))
        for row, module in rows
        if module in SUBSCRIBED_MODULES
    ]


def change_scan(tables):
    first_run_end = EPOCH + timedelta(seconds=1580342400)
    for row in tables["source_changes"]:
        if row["modified_at"] > START:
            run_no = 1 if row["modified_at"] <= first_run_end else 2
            yield row["seq"], run_no, row["record_id"], op_name(row), row[
                "modified_at"
            ], row["record_json"]


def module_catalog(tables):
    modules_by_prefix = {
        row["id_prefix"]: name for name, row in modules(tables).items()
    }
    changes_by_prefix = group_by(
        tables["source_changes"], lambda row: row["record_id"].split("x")[0]
    )
    for prefix in {*modules_by_prefix, *changes_by_prefix}:
        rows, module = changes_by_prefix[prefix], modules_by_prefix.get(prefix)
        delete_count = sum(row["is_deleted"] for row in rows)
        record_ids = {row["record_id"] for row in rows}
        yield prefix, module, module in SUBSCRIBED_MODULES, len(
            rows
        ), delete_count, len(record_ids)


def record_id_split(tables):
    for record_id in group_history_by_record(tables):
        prefix, number_text, *_ = *record_id.split("x"), ""
        record_no = (
            int(number_text) if re.fullmatch("[0-9]{1,18}", number_text) else None
        )
        yield record_id, prefix, record_no, module_of(tables, record_id)


def record_history(tables):
    for record_id, rows in group_history_by_record(tables).items():
        versions = [
            (row, next_row)
            for row, next_row in pairwise([*rows, None])
            if not row["is_deleted"]
        ]
        for version_no, (row, next_row) in enumerate(versions, 1):
            version_end = (
                (next_row["modified_at"], next_row["seq"], op_name(next_row))
                if next_row
                else (None, None, None)
            )
            yield row["seq"], record_id, version_no, row[
                "modified_at"
            ], *version_end, next_row is None


def snapshot_as_of(tables):
    for record_id, rows in group_history_by_record(
        tables, lambda row: is_usable(row) and row["modified_at"] <= START
    ).items():
        row, module = sort_by(rows, "modified_at", "seq")[-1], module_of(
            tables, record_id
        )
        if module in SUBSCRIBED_MODULES and not row["is_deleted"]:
            yield record_id, module, *pick(row, "seq", "modified_at", "record_json")


def field_change_log(tables):
    for record_id, rows in group_history_by_record(tables, is_usable).items():
        for before, after in pairwise(rows):
            if before["is_deleted"] or after["is_deleted"]:
                continue
            old_fields = parse_fields(before["record_json"])
            new_fields = parse_fields(after["record_json"])
            for name in {*old_fields, *new_fields} - {"modifiedtime"}:
                if get_field_text(old_fields, name) != get_field_text(new_fields, name):
                    yield after["seq"], name, record_id, after[
                        "modified_at"
                    ], get_field_text(old_fields, name), get_field_text(
                        new_fields, name
                    )


def schema_drift(tables):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    observed_fields = [
        (module, name, json_types.get(type(value), "null"), row["modified_at"])
        for row in tables["source_changes"]
        if (module := module_of(tables, row["record_id"])) and not row["is_deleted"]
        for name, value in parse_fields(row["record_json"]).items()
    ]
    for (module, name, json_type), rows in group_by(
        observed_fields, lambda row: row[:3]
    ).items():
        timestamps = [row[3] for row in rows]
        settings = modules(tables)[module]
        config_flags = name in settings["field_names"], name in (
            settings["copied_fields"] or ()
        )
        yield module, name, json_type, len(rows), min(timestamps), max(
            timestamps
        ), *config_flags


def hot_records(tables):
    changes_by_module = group_by(
        tables["source_changes"], lambda row: module_of(tables, row["record_id"])
    )
    for module, rows in changes_by_module.items():
        for record_id, count in Counter(row["record_id"] for row in rows).items():
            if module and count * 500 >= len(rows):
                yield record_id, module, len(rows), count


def _is_successful(poll):
    return parse_fields(poll["response_body"]).get("success") is True


def _entries(poll):
    """Yield ``(operation, entry_no, record_id, element)`` for each element of the ``updated`` and ``deleted`` lists."""
    result = only(dict, parse_fields(poll["response_body"]).get("result")) or {}
    for operation, list_name in ("update", "updated"), ("delete", "deleted"):
        for entry_no, element in enumerate(only(list, result.get(list_name)) or [], 1):
            record_id = (
                element
                if operation == "delete"
                else (only(dict, element) or {}).get("id")
            )
            yield operation, entry_no, only(str, record_id), element


def _successful_polls(tables):
    return filter(_is_successful, sort_by(tables["sync_responses"], "sync_no"))


def _changes(poll):
    return [entry for entry in _entries(poll) if entry[2] is not None]


def change_union(tables):
    for poll in _successful_polls(tables):
        for send_no, (operation, _, record_id, _) in enumerate(_changes(poll), 1):
            yield poll["sync_no"], send_no, operation, record_id


def change_unnest(tables):
    rows = [
        (poll["sync_no"], *entry[:3])
        for poll in _successful_polls(tables)
        for entry in _changes(poll)
    ]
    last_row_no_by_id = {row[3]: row_no for row_no, row in enumerate(rows, 1)}
    return [
        (*row, last_row_no_by_id[row[3]] == row_no, row_no)
        for row_no, row in enumerate(rows, 1)
    ]


def sync_publish(tables):
    for poll in _successful_polls(tables):
        subscribed_changes = [
            entry
            for entry in _changes(poll)
            if module_of(tables, entry[2]) in SUBSCRIBED_MODULES
        ]
        for send_no, (operation, _, record_id, element) in enumerate(
            subscribed_changes, 1
        ):
            key = change_key(operation, module_of(tables, record_id))
            field_count = len(element) if operation == "update" else None
            yield poll[
                "sync_no"
            ], send_no, "first_topic", key, record_id, field_count, to_compact_json(
                element
            )


def retrieve_by_id(tables):
    records_by_id = current_records(tables)
    for record_id, change_count in Counter(
        row[3] for row in change_union(tables)
    ).items():
        row = records_by_id.get(record_id, {})
        yield record_id, change_count, bool(row), row.get("seq"), row.get("record_json")


def sync_export(tables):
    records_by_id = current_records(tables)
    for poll in _successful_polls(tables):
        entries = [("sync", 0, None, parse_fields(poll["response_body"]).get("result"))]
        for operation, entry_no, record_id, element in _entries(poll):
            entries.append((f"{operation}d", entry_no, record_id, element))
            if record_id is not None:
                record = parse_json_object(
                    records_by_id.get(record_id, {}).get("record_json")
                )
                entries.append((f"{operation}d_retrieved", entry_no, record_id, record))
        for kind, entry_no, record_id, payload in entries:
            field_count = len(payload) if isinstance(payload, dict) else None
            yield kind, poll[
                "sync_no"
            ], entry_no, record_id, field_count, to_compact_json(payload)


def sync_outages(tables):
    runs = [
        list(polls)
        for _, polls in groupby(
            sort_by(tables["sync_responses"], "sync_no"), _is_successful
        )
    ]
    for run, next_run in pairwise([*runs, None]):
        if not _is_successful(run[0]):
            recovery = (
                (next_run[0]["polled_at"], len(list(_entries(next_run[0]))))
                if next_run
                else (None, None)
            )
            yield run[0]["sync_no"], run[-1]["sync_no"], len(run), run[0][
                "polled_at"
            ], *recovery


def sync_cursor_audit(tables):
    def get_failure_reason(poll):
        if (
            not _is_successful(poll)
            or parse_fields(poll["response_body"]).get("result") is None
        ):
            return "failed"
        return (
            None
            if re.fullmatch("[0-9]{1,18}", poll["since_text"]) and get_interval(poll)
            else "bad_cursor"
        )

    def get_interval(poll):
        since = int(poll["since_text"])
        until = (poll["polled_at"] - EPOCH) // timedelta(seconds=1)
        return (since, until) if since <= until else None

    def count_uncovered_seconds(gap_start, gap_end, intervals):
        boundaries = sorted(
            {
                gap_start,
                gap_end,
                *(
                    bound
                    for interval in intervals
                    for bound in interval
                    if gap_start < bound < gap_end
                ),
            }
        )
        return sum(
            end - start
            for start, end in pairwise(boundaries)
            if not any(since <= start and end <= until for since, until in intervals)
        )

    for poller, polls in group_by(
        sort_by(tables["sync_polls"], "sync_no"), lambda poll: poll["poller"]
    ).items():
        yield from (
            (poll["sync_no"], poller, get_failure_reason(poll), None, None, None)
            for poll in polls
            if get_failure_reason(poll)
        )
        intervals, high_watermark = {
            poll["sync_no"]: get_interval(poll)
            for poll in polls
            if not get_failure_reason(poll)
        }, None
        for sync_no, (since, until) in intervals.items():
            if high_watermark is None or since == high_watermark:
                yield sync_no, poller, (
                    "first" if high_watermark is None else "continuous"
                ), None, None, None
            elif since > high_watermark:
                yield sync_no, poller, "skipped", high_watermark, since, count_uncovered_seconds(
                    high_watermark, since, intervals.values()
                )
            else:
                yield sync_no, poller, "reread", since, min(high_watermark, until), None
            high_watermark = max(until, high_watermark or 0)


def source_poll_stream(tables):
    for poller, polls in group_by(
        sort_by(tables["sync_polls"], "sync_no"), lambda poll: poll["poller"]
    ).items():
        cursor = 1580083200
        for poll in polls:
            request_cursor = cursor
            succeeded = (
                _is_successful(poll)
                and parse_fields(poll["response_body"]).get("result") is not None
            )
            if succeeded:
                cursor = (poll["polled_at"] - EPOCH) // timedelta(seconds=1)
            messages = [
                (row[1], *row[3:5], row[6])
                for row in sync_publish(tables | {"sync_responses": [poll]})
            ]
            for send_no, *message in messages or [(0, None, None, None)]:
                yield poll[
                    "sync_no"
                ], send_no, poller, succeeded, request_cursor, cursor, *message


def _parse_catalog(response):
    """Map each ID prefix to its module and field names, or return None if the response has no valid catalog."""

    def get_string(value, field="name"):
        return only(str, (only(dict, value) or {}).get(field))

    result = (
        only(dict, parse_fields(response["response_body"]).get("result"))
        if _is_successful(response)
        else None
    )
    descriptors = [
        descriptor
        for descriptor in (result or {}).values()
        if get_string(descriptor) and get_string(descriptor, "idPrefix")
    ]
    catalog = {
        descriptor["idPrefix"]: (
            descriptor["name"],
            set(
                filter(
                    None, map(get_string, only(list, descriptor.get("fields")) or ())
                )
            ),
        )
        for descriptor in descriptors
    }
    return catalog if result is not None and len(catalog) == len(descriptors) else None


def describe_catalog(tables):
    versions, current_versions = [], {}
    for response in sort_by(tables["describe_responses"], "describe_no"):
        if (catalog := _parse_catalog(response)) is None:
            continue
        poller, describe_no = pick(response, "poller", "describe_no")
        previous_versions, current_versions[poller] = (
            current_versions.get(poller, {}),
            {},
        )
        for prefix, (module, field_names) in catalog.items():
            key = prefix, module, ",".join(sorted(field_names))
            if key not in previous_versions:
                copied_fields = set(
                    filter(
                        None, modules(tables).get(module, {}).get("copied_fields") or ()
                    )
                )
                versions.append(
                    [
                        poller,
                        prefix,
                        describe_no,
                        None,
                        0,
                        *key[1:],
                        ",".join(sorted(copied_fields - field_names)),
                    ]
                )
            current_versions[poller][key] = previous_versions.pop(key, versions[-1])
            current_versions[poller][key][4] += 1
        for expired_version in previous_versions.values():
            expired_version[3] = describe_no
    return versions
