"""Test job side outputs: quarantined rows, full target tables, cursors and reports."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from syncline.sources.cursors import (
    EPOCH_MICROSECONDS,
    EPOCH_SECONDS,
    JOURNAL_POSITION,
    Cursor,
)
from tests.rows import timestamp_at
from tests.sequential import commands, index, replication, requests
from tests.sequential.values import (
    EPOCH,
    parse_json_object,
    parse_fields,
    group_by,
    modules,
    pick,
)
from tests.support import read_output, run_job

MESSAGE_COLUMNS = ("partition_no", "offset_no", "sent_at", "msg_key", "msg_value")
RECORD_COLUMNS = ("record_no", "record_id", "module_name", "created_at", "record_json")


def count_by_columns(rows, *columns):
    return Counter(pick(row, *columns) for row in rows)


@pytest.mark.parametrize(
    ("job_name", "folder", "reason"),
    [
        ("change_decode", "messages/verdict=quarantine", "status"),
        ("replica_stream", "quarantine", "reason"),
        ("quarantine_replay", "quarantine", "reason"),
    ],
)
def test_invalid_changes_are_quarantined_unchanged(
    job_name, folder, reason, run_on_sample, sample
):
    invalid = (
        row
        for row in replication.decode_changes(sample.tables)
        if row["status"] not in ("upsert", "delete", "skipped")
    )
    written = read_output(run_on_sample(job_name).out_dir, folder)
    assert count_by_columns(written, *MESSAGE_COLUMNS, reason) == count_by_columns(
        invalid, *MESSAGE_COLUMNS, "status"
    )


def test_replay_keeps_unresolved_messages_quarantined(run_on_sample):
    out_dir = run_on_sample("quarantine_replay").out_dir
    before = read_output(out_dir, "quarantine")
    after = read_output(out_dir, "still_quarantined")
    released = count_by_columns(before, *MESSAGE_COLUMNS) - count_by_columns(
        after, *MESSAGE_COLUMNS
    )
    assert {parse_fields(key)["module"] for *_, key, _ in released} == {"Cases"}
    assert all(
        parse_fields(row["msg_key"]).get("module") != "Cases"
        for row in after
        if row["reason"] == "unconfigured"
    )


def test_duplicate_source_ids_are_reported_as_conflicts(run_on_sample, sample):
    changed = replication.group_changes_by_record(sample.tables)
    ids = replication.replica_ids(sample.tables)
    conflicts = read_output(run_on_sample("replica_stream").out_dir, "conflicts")
    expected = Counter(
        (*key, len(copies))
        for key, copies in ids.items()
        if len(copies) > 1 and key in changed
    )
    assert (
        expected
        and count_by_columns(conflicts, "module_name", "source_id", "copies")
        == expected
    )


@pytest.mark.parametrize(
    ("job_name", "removed_id"),
    [
        ("record_delete", lambda row: row.deleted_id),
        ("replica_dedupe", lambda row: row.is_kept or row.record_id),
    ],
)
def test_deletes_leave_other_records_unchanged(
    job_name, removed_id, run_on_sample, sample
):
    result = run_on_sample(job_name)
    removed = set(map(removed_id, result.rows))
    expected = (
        row
        for row in sample.tables["target_records"]
        if row["record_id"] not in removed
    )
    assert count_by_columns(
        read_output(result.out_dir, "target_records"), *RECORD_COLUMNS
    ) == count_by_columns(expected, *RECORD_COLUMNS)


@pytest.mark.parametrize(
    "job_name",
    [
        "record_create",
        "record_upsert",
        "command_log_merge",
        "command_log_replay",
        "request_writes",
        "replica_backfill",
    ],
)
def test_inserted_records_get_unique_ids_and_existing_ids_are_preserved(
    job_name, run_on_sample, sample
):
    existing = sample.tables["target_records"]
    written = read_output(run_on_sample(job_name).out_dir, "target_records")
    inserted = [row for row in written if row["origin"]]
    assert inserted and len({row["record_id"] for row in existing + inserted}) == len(
        existing + inserted
    )
    assert len({row["record_no"] for row in existing + inserted}) == len(
        existing + inserted
    )
    for row in inserted:
        assert (
            row["record_id"]
            == f"{modules(sample.tables)[row['module_name']]['id_prefix']}x{row['record_no']}"
        )
        assert row["created_at"] is not None
    assert count_by_columns(
        (row for row in written if not row["origin"]), *RECORD_COLUMNS[:4]
    ) <= count_by_columns(existing, *RECORD_COLUMNS[:4])


@pytest.mark.parametrize(
    ("job_name", "operations"),
    [
        ("record_create", ["create"]),
        ("record_update", ["update"]),
        ("record_revise", ["revise"]),
        ("command_log_merge", ["create", "update", "revise", "delete"]),
        ("command_log_replay", commands.OPERATIONS),
    ],
)
def test_outcome_is_written_for_every_command(
    job_name, operations, run_on_sample, sample
):
    written = read_output(run_on_sample(job_name).out_dir, "outcomes")
    assert count_by_columns(written, "command_no", "outcome") == Counter(
        commands.apply(sample.tables, *operations).outcomes
    )
    assert all(
        (row["verdict"] == "accepted") == (row["outcome"] in commands.SUCCESS_OUTCOMES)
        for row in written
    )


def test_requests_are_partitioned_into_valid_and_rejected_unchanged(
    run_on_sample, sample
):
    out_dir = run_on_sample("request_validation").out_dir
    expected = group_by(
        requests.read_requests(sample.tables),
        lambda row: "rejected" if row["reason"] else "valid",
    )
    for verdict, rows in expected.items():
        written = read_output(out_dir, "requests", f"verdict={verdict}")
        assert count_by_columns(
            written, *MESSAGE_COLUMNS, "reason"
        ) == count_by_columns(rows, *MESSAGE_COLUMNS, "reason")


def test_failed_revises_are_dead_lettered_with_their_command(run_on_sample, sample):
    failed = read_output(run_on_sample("request_writes").out_dir, "failed_revises")
    expected = [
        row[:3]
        for row in requests.request_stream(sample.tables)
        if row[6] == "Unknown id"
    ]
    assert expected and count_by_columns(failed, *requests.POSITION) == Counter(
        expected
    )
    assert all(
        set(parse_fields(row["command_json"])) == {"elementType", "element"}
        for row in failed
    )


def test_get_requests_with_invalid_dates_are_written_to_error_partition(
    run_on_sample, sample
):
    errors = read_output(
        run_on_sample("lookup_id_or_name_at").out_dir, "gets", "verdict=error"
    )
    expected = count_by_columns(
        (
            row
            for row in requests.read_requests(sample.tables)
            if row["reason"] == "Bad date"
        ),
        *MESSAGE_COLUMNS,
    )
    assert (
        expected
        and count_by_columns(
            (row for row in errors if row["reason"] == "Bad date"), *MESSAGE_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("operation", ["put", "patch", "delete"])
def test_full_index_is_written(operation, run_on_sample, sample):
    written = {}
    for row in read_output(
        run_on_sample(f"index_{operation}").out_dir, "index_documents"
    ):
        document = parse_json_object(row["doc_json"])
        if row.get("origin"):
            assert document.pop("id") == row["doc_id"]
        written[row["index_name"], row.get("origin") or row["doc_id"]] = document
    expected, _ = index.apply(sample.tables, operation)
    for (_, ref), document in expected.items():
        if ref.startswith("new:"):
            document.pop("id", None)
    assert written == expected


def test_rebuilt_tables_store_source_id_in_key_field(run_on_sample):
    result = run_on_sample("replica_rebuild")
    for module, key_field in ("Contacts", "cf_1163"), ("Accounts", "cf_1145"):
        stored_ids = [
            row[key_field] for row in read_output(result.out_dir, "tables", module)
        ]
        assert sorted(stored_ids) == sorted(
            row.source_id for row in result.rows if row.module_name == module
        )


def test_outbox_messages_are_partitioned_by_topic_and_key(run_on_sample, sample):
    result = run_on_sample("topic_publish")
    folders = {path.name for path in Path(result.out_dir, "topics").glob("folder=*")}
    assert folders == {f"folder={row.topic}" for row in result.rows}
    rows_by_key = group_by(result.rows, lambda row: (row.topic, row.msg_key))
    assert all(
        len({row.partition_no for row in rows}) == 1 for rows in rows_by_key.values()
    )
    assert {row.partition_no for row in result.rows} == {0, 1, 2}
    assert len(result.rows) + len(read_output(result.out_dir, "unsendable")) == len(
        sample.tables["outbox_messages"]
    )


def test_cursors_store_latest_position_and_validate_unit(spark, run_on_sample, sample):
    def load_position(job_name, unit):
        return (
            Cursor(spark, f"{run_on_sample(job_name).out_dir}/cursor", unit)
            .load()
            .position
        )

    changes = sample.tables["source_changes"]
    polls = sample.tables["sync_responses"]
    last_polled_at = max(
        row["polled_at"]
        for row in polls
        if parse_fields(row["response_body"]).get("success") is True
    )
    assert load_position("sync_publish", EPOCH_SECONDS) == (
        last_polled_at - EPOCH
    ) // timedelta(seconds=1)
    scanned_until = EPOCH + timedelta(
        microseconds=load_position("change_scan", EPOCH_MICROSECONDS)
    )
    assert scanned_until == max(row["modified_at"] for row in changes)
    assert load_position("replica_backfill", JOURNAL_POSITION) == max(
        row["seq"] for row in changes
    )
    with pytest.raises(ValueError, match="counts in journal position"):
        load_position("replica_backfill", EPOCH_SECONDS)


def test_export_preserves_raw_json_of_every_record(spark, dataset, out):
    raw_json = '{"huge": 1e400,\n"long": 123456789012345678901234567890123456789012}'
    records = [
        (1, "9x1", "Unknown", timestamp_at(1e-6), raw_json),
        (2, "9x2", "a/b", timestamp_at(0), "{cut"),
        (3, "", "", timestamp_at(0), "{}"),
    ]
    rows = run_job(spark, "json_export", dataset(target_records=records), out).rows
    texts = [(raw_json.replace("\n", " "), None), (None, "{cut"), ("{}", None)]
    assert sorted(map(tuple, rows)) == [
        (*row[:4], None, *text) for row, text in zip(records, texts)
    ]
