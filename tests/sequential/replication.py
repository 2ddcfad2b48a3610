"""Sequential reference implementations for the change topic and target replication jobs."""

import re
from itertools import pairwise, takewhile

from tests.sequential import source
from tests.sequential.values import (
    START,
    SUBSCRIBED_MODULES,
    parse_json_object,
    sort_by,
    to_compact_json,
    get_field_text,
    parse_fields,
    flatten_populated_fields,
    group_by,
    deduplicate_and_sort_messages,
    key_fields,
    module_of,
    modules,
    only,
    parse,
    pick,
    parse_timestamp,
    stored_records,
    text,
)

MESSAGE_POSITION = ("partition_no", "offset_no")
RECORD_KEY = ("module", "source_id")


def decode_changes(tables):
    replicated_modules = key_fields(tables)
    for row in deduplicate_and_sort_messages(tables["change_messages"], "first_topic"):
        key = parse_json_object(row["msg_key"])
        value = parse(row["msg_value"])
        operation = get_field_text(key, "operation")
        module = get_field_text(key, "module")
        payload_id = only(
            str, value if operation == "delete" else (only(dict, value) or {}).get("id")
        )
        if key is None:
            status = "bad_key"
        elif operation not in ("update", "delete"):
            status = "skipped"
        elif module not in replicated_modules:
            status = "unconfigured"
        elif not payload_id:
            status = "bad_value"
        else:
            status = "upsert" if operation == "update" else "delete"
        source_id = payload_id if status in ("upsert", "delete") else None
        yield row | {
            "status": status,
            "op": operation,
            "module": module,
            "source_id": source_id,
            "value": value,
        }


def valid(tables):
    return [change for change in decode_changes(tables) if change["source_id"]]


def group_changes_by_record(tables):
    return group_by(valid(tables), lambda change: pick(change, *RECORD_KEY))


def replica_ids(tables):
    """Map each (module, source ID) pair to its target IDs, ordered by record number."""
    keys = key_fields(tables)
    store = stored_records(tables)
    replica_keys = (store_key for store_key in store if store_key[0] in keys)
    groups = group_by(
        replica_keys,
        lambda store_key: (
            store_key[0],
            get_field_text(store[store_key], keys[store_key[0]]),
        ),
    )
    return {
        key: [store_key[1] for store_key in store_keys]
        for key, store_keys in groups.items()
        if key[1]
    }


def project_record(tables, module, source_id, record):
    copied_fields = {
        name: record.get(name)
        for name in modules(tables)[module]["copied_fields"] or ()
    }
    return (
        copied_fields
        | {"assigned_user_id": "19x1"}
        | {key_fields(tables)[module]: source_id}
    )


def replicate(tables, changes):
    store = stored_records(tables)
    ids = replica_ids(tables)
    for module, source_id, operation, record in changes:
        target_ids = ids.setdefault((module, source_id), [])
        if len(target_ids) > 1:
            continue
        if operation == "update":
            target_ids[:] = target_ids or [f"new:{source_id}"]
            store.setdefault((module, target_ids[0]), {}).update(
                project_record(tables, module, source_id, record)
            )
        elif target_ids:
            del store[module, target_ids.pop()]
    return store


def replica_stream(tables):
    changes = (pick(change, *RECORD_KEY, "op", "value") for change in valid(tables))
    return flatten_populated_fields(replicate(tables, changes), key_fields(tables))


def sync_to_replica(tables):
    changes = (
        (parse(key)["module"], record_id, parse(key)["operation"], parse(value))
        for *_, key, record_id, _, value in source.sync_publish(tables)
    )
    return flatten_populated_fields(replicate(tables, changes), SUBSCRIBED_MODULES)


def change_decode(tables):
    return [
        pick(change, *MESSAGE_POSITION, "status", "op", *RECORD_KEY)
        for change in decode_changes(tables)
    ]


def operation_split(tables):
    return [
        pick(change, *MESSAGE_POSITION, "status", *RECORD_KEY)
        for change in valid(tables)
    ]


def change_rate_stream(tables):
    def get_hour_and_module(change):
        return (
            change["sent_at"].replace(minute=0, second=0, microsecond=0),
            change["module"] or "",
        )

    for key, changes in group_by(decode_changes(tables), get_hour_and_module).items():
        counts = [
            sum(change["status"] == status for change in changes)
            for status in ("upsert", "delete", "skipped")
        ]
        yield *key, *counts, len(changes) - sum(counts)


def latest_change(tables):
    for key, changes in group_changes_by_record(tables).items():
        has_delete = any(change["op"] == "delete" for change in changes)
        yield *key, *pick(
            changes[-1], "op", "sent_at", *MESSAGE_POSITION, "msg_value"
        ), len(changes), has_delete


def change_log_compaction(tables):
    for changes in group_changes_by_record(tables).values():
        compacted = [change for change in changes if change["op"] == "delete"][-1:]
        compacted += [change for change in changes[-1:] if change["op"] == "update"]
        yield from (
            pick(
                change,
                *MESSAGE_POSITION,
                *RECORD_KEY,
                "sent_at",
                "msg_key",
                "msg_value",
            )
            for change in compacted
        )


def redundant_update_filter(tables):
    deduplicated = []
    for (module, _), changes in group_changes_by_record(tables).items():
        copied_fields = modules(tables)[module]["copied_fields"] or ()
        for previous, change in pairwise([None, *changes]):
            both_updates = previous and previous["op"] == change["op"] == "update"
            if both_updates and all(
                get_field_text(previous["value"], name)
                == get_field_text(change["value"], name)
                for name in copied_fields
            ):
                deduplicated[-1][-1] += 1
            else:
                deduplicated.append(
                    [*pick(change, *MESSAGE_POSITION, *RECORD_KEY, "op"), 0]
                )
    return deduplicated


def field_projection(tables):
    for change in valid(tables):
        if change["op"] == "update":
            for name in modules(tables)[change["module"]]["copied_fields"] or ():
                yield *pick(change, *MESSAGE_POSITION, "module"), name, get_field_text(
                    change["value"], name
                )


def _active_record_changes(tables):
    return {
        key: changes
        for key, changes in group_changes_by_record(tables).items()
        if changes[-1]["op"] == "update"
    }


def external_key_mapping(tables):
    for key, changes in _active_record_changes(tables).items():
        for name, value in project_record(tables, *key, changes[-1]["value"]).items():
            yield *key, name, text(value), name == key_fields(tables)[key[0]]


def replica_rebuild(tables):
    field_names = "firstname lastname phone email birthday accountname website email1 email2 fax assigned_user_id".split()
    for key, changes in _active_record_changes(tables).items():
        if key[0] in SUBSCRIBED_MODULES:
            record = project_record(tables, *key, changes[-1]["value"])
            yield *key, *(get_field_text(record, name) for name in field_names)


def quarantine_replay(tables):
    settings = [modules(tables)["Cases"] | {"key_fields": ["case_ref"]}]
    for (_, source_id), changes in _active_record_changes(
        tables | {"module_settings": settings}
    ).items():
        field_values = (
            get_field_text(changes[-1]["value"], name)
            for name in ("title", "status", "priority")
        )
        yield source_id, *field_values, "19x1", len(changes)


def external_key_lookup(tables):
    ids = replica_ids(tables)
    return [
        (*key, target_id, len(ids[key]), target_id == ids[key][0])
        for key in group_changes_by_record(tables)
        for target_id in ids.get(key, ())
    ]


def first_match(tables):
    return [row[:3] for row in external_key_lookup(tables) if row[4]]


def record_delete(tables):
    ids = replica_ids(tables)
    for change in valid(tables):
        if change["op"] == "delete":
            remaining_ids = ids.get(pick(change, *RECORD_KEY))
            yield *pick(change, *MESSAGE_POSITION, *RECORD_KEY), (
                remaining_ids.pop(0) if remaining_ids else None
            )


def replica_commands(tables):
    ids = replica_ids(tables)
    for change in valid(tables):
        position = pick(change, *MESSAGE_POSITION)
        key = pick(change, *RECORD_KEY)
        if change["op"] == "update":
            element = project_record(tables, *key, change["value"])
            null_count = sum(value is None for value in element.values())
            yield *position, "upsert", *key, key_fields(tables)[
                key[0]
            ], None, null_count, to_compact_json(element)
        elif key in ids:
            yield *position, "delete", *key, None, ids[key][0], None, None


def remote_replication(tables):
    ids = replica_ids(tables)
    for key, changes in group_changes_by_record(tables).items():
        target_ids, commands = ids.get(key, []), []
        for change in changes:
            if change["op"] == "update":
                target_ids = target_ids or [f"new:{key[1]}"]
                element = to_compact_json(project_record(tables, *key, change["value"]))
                commands.append(
                    (
                        change,
                        "upsert",
                        key_fields(tables)[key[0]],
                        None,
                        "19x1",
                        element,
                    )
                )
            elif target_ids:
                commands.append(
                    (change, "delete", None, target_ids.pop(0), "19x1", None)
                )
        for send_no, (change, *command) in enumerate(commands, 1):
            yield *pick(change, *MESSAGE_POSITION), *key, send_no, *command


def command_build(tables):
    for (
        *position,
        operation,
        module,
        _,
        search_on,
        target_id,
        _,
        element,
    ) in replica_commands(tables):
        parameters = (
            {"id": target_id}
            if operation == "delete"
            else {"element": element, "searchOn": search_on}
        )
        yield *position, operation, to_compact_json(
            {"elementType": module} | parameters
        )


def change_order_audit(tables):
    for key, changes in group_changes_by_record(tables).items():
        max_modified_at = None
        for change in changes:
            modified_at = parse_timestamp(
                get_field_text(change["value"], "modifiedtime")
            )
            if modified_at and max_modified_at and modified_at < max_modified_at:
                yield *pick(
                    change, *MESSAGE_POSITION
                ), *key, modified_at, max_modified_at, change is changes[-1]
            elif modified_at:
                max_modified_at = modified_at


def capture_loss_audit(tables):
    def matches_journal_row(change, row):
        if row["is_deleted"]:
            return change["op"] == "delete" and change["sent_at"] >= row["modified_at"]
        return get_field_text(change["value"], "modifiedtime") == row[
            "modified_at"
        ].strftime("%Y-%m-%d %H:%M:%S")

    changes = group_changes_by_record(tables)
    for record_id, rows in source.group_history_by_record(
        tables, lambda row: row["modified_at"] <= START
    ).items():
        key = module_of(tables, record_id), record_id
        delivered_seqs = {
            row["seq"]
            for row in rows
            if any(matches_journal_row(change, row) for change in changes[key])
        }
        for row in rows:
            if key[0] in SUBSCRIBED_MODULES and row["seq"] not in delivered_seqs:
                is_superseded = any(seq > row["seq"] for seq in delivered_seqs)
                yield row["seq"], *key, source.op_name(row), row[
                    "modified_at"
                ], is_superseded


def replica_reconcile(tables):
    keys = key_fields(tables)
    store = stored_records(tables)
    ids = replica_ids(tables)
    latest_rows = {
        (module_of(tables, record_id), record_id): rows[-1]
        for record_id, rows in source.group_history_by_record(tables).items()
    }
    for key in {*ids, *(key for key in latest_rows if key[0] in keys and key[1])}:
        module, row, target_ids, stale_fields = (
            key[0],
            latest_rows.get(key),
            ids.get(key, []),
            None,
        )
        if row is None:
            status = "unknown"
        elif row["is_deleted"]:
            status = "undeleted" if target_ids else "gone"
        elif (record := parse_json_object(row["record_json"])) is None:
            status = "unreadable"
        elif len(target_ids) != 1:
            status = "duplicate" if target_ids else "missing"
        else:
            compared_fields = set(modules(tables)[module]["copied_fields"] or ()) - {
                keys[module],
                "assigned_user_id",
            }
            mismatched_fields = [
                name
                for name in sorted(compared_fields)
                if get_field_text(record, name)
                != get_field_text(store[module, target_ids[0]], name)
            ]
            status, stale_fields = (
                ("stale", ",".join(mismatched_fields))
                if mismatched_fields
                else ("equal", None)
            )
        yield *key, status, len(target_ids), (
            target_ids[0] if target_ids else None
        ), stale_fields


def _backfilled(tables):
    store = stored_records(tables)
    ids = replica_ids(tables)
    source_records = source.current_records(tables)
    for module, source_id, status, _, target_id, _ in replica_reconcile(tables):
        if status in ("missing", "stale"):
            record = project_record(
                tables,
                module,
                source_id,
                parse_fields(source_records[source_id]["record_json"]),
            )
            store.setdefault((module, target_id or f"new:{source_id}"), {}).update(
                record
            )
        elif status == "undeleted":
            for replica_id in ids[module, source_id]:
                del store[module, replica_id]
    return store


def replica_backfill(tables):
    return flatten_populated_fields(_backfilled(tables), key_fields(tables))


def replica_bootstrap(tables):
    journal = sort_by(tables["source_changes"], "seq")
    keys = key_fields(tables)
    snapshot_rows = list(takewhile(lambda row: row["modified_at"] <= START, journal))
    record_numbers = {
        pick(row, "module_name", "record_id"): str(row["record_no"])
        for row in tables["target_records"]
    }
    records = [
        {
            "record_no": 0,
            "module_name": store_key[0],
            "record_id": record_numbers.get(store_key, store_key[1]),
            "record_json": to_compact_json(fields),
        }
        for store_key, fields in _backfilled(
            tables | {"source_changes": snapshot_rows}
        ).items()
    ]
    changes = []
    for row in journal[len(snapshot_rows) :]:
        module, record = module_of(tables, row["record_id"]), parse_fields(
            row["record_json"]
        )
        source_id = (
            row["record_id"] if row["is_deleted"] else only(str, record.get("id"))
        )
        if module in keys and source_id:
            changes.append((module, source_id, source.op_name(row), record, row["seq"]))

    store = replicate(
        tables | {"target_records": records}, (change[:4] for change in changes)
    )
    changes_by_record = group_by(changes, lambda change: change[:2])
    for module, record_ref, *field_entry in flatten_populated_fields(store, keys):
        seqs = [
            change[4]
            for change in changes_by_record[
                module, get_field_text(store[module, record_ref], keys[module])
            ]
        ]
        yield module, record_ref, *field_entry, len(seqs), max(seqs, default=None)


def replica_dedupe(tables):
    store = stored_records(tables)
    for (module, source_id), target_ids in replica_ids(tables).items():
        for target_id in target_ids if len(target_ids) > 1 else ():
            record, survivor = store[module, target_id], store[module, target_ids[0]]
            mismatch_count = sum(
                get_field_text(record, name) != get_field_text(survivor, name)
                for name in {*record, *survivor}
            )
            yield target_id, module, source_id, target_ids[0], target_id == target_ids[
                0
            ], len(target_ids), mismatch_count


def echo_chains(tables):
    keys = key_fields(tables)
    source_ids = {
        store_key: get_field_text(record, keys[store_key[0]])
        for store_key, record in stored_records(tables).items()
        if store_key[0] in keys
    }
    for module, record_id in source_ids:
        path = [record_id]
        while (module, source_ids[module, path[-1]]) in source_ids and path.count(
            path[-1]
        ) == 1:
            path.append(source_ids[module, path[-1]])
        if path.count(path[-1]) > 1:
            yield record_id, module, None, None, None, True
        elif len(path) > 1:
            yield record_id, module, path[-1], len(path) - 1, source_ids[
                module, path[-1]
            ], False


def contact_clusters(tables):
    clusters = []
    for row in tables["target_records"]:
        if row["module_name"] == "Contacts":
            record = parse_fields(row["record_json"])
            email = (get_field_text(record, "email") or "").strip(" ").encode().lower()
            match_keys = {
                email,
                *(
                    re.sub("[^0-9]", "", get_field_text(record, name) or "")
                    for name in ("phone", "mobile")
                ),
            }
            match_keys, members = match_keys - {"", b""}, [row]
            for matching_cluster in [
                cluster for cluster in clusters if cluster[0] & match_keys
            ]:
                clusters.remove(matching_cluster)
                match_keys, members = (
                    match_keys | matching_cluster[0],
                    members + matching_cluster[1],
                )
            clusters.append((match_keys, members))
    for _, members in clusters:
        yield from (
            (
                row["record_id"],
                min(member["record_no"] for member in members),
                len(members),
            )
            for row in members
        )


def field_inventory(tables):
    for module, rows in group_by(
        tables["target_records"], lambda row: row["module_name"]
    ).items():
        fields = (
            field for row in rows for field in parse_fields(row["record_json"]).items()
        )
        for name, pairs in group_by(fields, lambda field: field[0]).items():
            field_values = [text(value) for _, value in pairs]
            yield module, name, len(field_values), field_values.count(
                None
            ), field_values.count(""), len(rows) - len(field_values)
