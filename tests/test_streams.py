"""Tests that streaming results are unaffected by batch boundaries, late data, redelivery and restarts."""

import json
import os
from collections import Counter
from pathlib import Path

import pytest

from syncline.catalog import Catalog, KeyFieldConflict
from syncline.functions.messages import LOG_ORDER
from syncline.sources.tables import read_table, stream_table
from syncline.sources.topics import TopicFolder
from syncline.streaming.capture import start_capture
from syncline.streaming.index import index_stream, read_index
from syncline.streaming.monitors import topic_trace_stream
from syncline.streaming.replica import read_replica, replica_stream, start_replica
from syncline.streaming.request_patterns import request_session_stream
from syncline.streaming.requests import request_stream
from tests.rows import (
    timestamp_at,
    make_change,
    get,
    make_index_operation,
    make_record,
    make_request,
)
from tests.sequential.values import sort_by
from tests.support import (
    assert_matches_reference,
    simulate_crash_before_commit,
    read_output,
    collect_row_counts,
    run_job,
    write_dataset,
    write_rows,
)

STREAMED_TABLES = {
    "activity_rollup_stream": ["activity_files"],
    "capture_stream": ["source_changes"],
    "change_rate_stream": ["change_messages"],
    "command_merge_stream": ["write_commands"],
    "index_stream": ["index_operations"],
    "replica_bootstrap": ["source_changes"],
    "replica_stream": ["change_messages"],
    "request_session_stream": ["request_messages"],
    "request_stream": ["request_messages"],
    "resend_dedup_stream": ["request_messages"],
    "save_signed_match_stream": ["request_messages"],
    "sync_publish": ["sync_responses"],
    "sync_to_replica": ["sync_responses"],
    "ticket_access_stream": ["service_calls"],
    "ticket_sales_stream": ["request_messages"],
    "topic_append_stream": ["outbox_messages"],
    "topic_trace_stream": ["change_messages", "request_messages"],
}
REQUIRED_ORDER = {
    "command_merge_stream": ["command_no"],
    "request_stream": LOG_ORDER,
    "ticket_sales_stream": LOG_ORDER,
    "topic_append_stream": ["message_no"],
}


@pytest.fixture(scope="module")
def run_with_mishaps(spark, odd, side_by_side, tmp_path_factory):
    """Stream half of the edge-case dataset, stop, stream the rest, then simulate a crash and restart.

    Rows are in random order, so the second half contains many late rows and some redeliveries.
    Jobs in REQUIRED_ORDER need ordered batches, and the bootstrap needs the start of its change log first.
    """
    base_dir = tmp_path_factory.mktemp("streams")

    def run_scenario(job_name):
        streamed_tables, out = {
            name: odd.tables[name] for name in STREAMED_TABLES[job_name]
        }, base_dir / job_name / "out"
        if job_name == "replica_bootstrap":
            sorted_changes = sort_by(streamed_tables["source_changes"], "seq")
            streamed_tables = {
                "source_changes": sorted_changes[:20] + sorted_changes[:19:-1]
            }
        if job_name in REQUIRED_ORDER:
            streamed_tables = {
                name: sort_by(rows, *REQUIRED_ORDER[job_name])
                for name, rows in streamed_tables.items()
            }
        first_halves = {
            name: rows[: len(rows) // 2] for name, rows in streamed_tables.items()
        }
        data = write_dataset(base_dir / job_name / "data", **odd.tables | first_halves)
        run_job(spark, job_name, data, out)
        for name, rows in streamed_tables.items():
            write_rows(data.path, name, rows[len(rows) // 2 :])
        before_crash = run_job(spark, job_name, data, out)
        simulate_crash_before_commit(out)
        return before_crash, run_job(spark, job_name, data, out)

    return side_by_side(
        run_scenario, "test_late_rows_a_stop_and_a_crash_change_nothing"
    )


@pytest.mark.parametrize("job_name", STREAMED_TABLES)
def test_late_rows_a_stop_and_a_crash_change_nothing(job_name, run_with_mishaps, odd):
    before_crash, after_restart = run_with_mishaps(job_name)
    assert_matches_reference(job_name, after_restart, odd)
    assert Counter(after_restart.rows) == Counter(before_crash.rows)
    commit_logs = [
        sorted(path.name for path in log_dir.glob("[0-9]*"))
        for log_dir in Path(after_restart.out_dir).rglob("commits")
    ]
    assert commit_logs and all(batch_ids == ["0", "1"] for batch_ids in commit_logs)


def test_periodic_capture_stays_active_and_quarantines_malformed_records(
    spark, dataset, out
):
    data = dataset(
        source_changes=[(1, "12x1", timestamp_at(0), False, '{"id":"12x1"}')]
    )
    topics = TopicFolder(spark, f"{out}/topics")
    changes_df = stream_table(spark, data.path, "source_changes")
    catalog = Catalog.load(spark, data.path)
    query = start_capture(
        changes_df, catalog, topics, out, topic="changes", period="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(
            data.path,
            "source_changes",
            [
                (2, "12x1", timestamp_at(-5), True, None),
                (3, "12x1", timestamp_at(1), False, "{"),
            ],
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    published = topics.read(
        "seq bigint, msg_key string, msg_value string, partition_no int", ["changes"]
    ).collect()
    assert sorted(row[:3] for row in published) == [
        (1, '{"operation":"update","module":"Contacts"}', '{"id":"12x1"}'),
        (2, '{"operation":"delete","module":"Contacts"}', '"12x1"'),
    ]
    assert len({row.partition_no for row in published}) == 1
    assert [(row["seq"], row["reason"]) for row in read_output(out, "quarantine")] == [
        (3, "unreadable_record")
    ]


def test_replica_applies_late_updates_and_deletes_in_log_order(spark, dataset, out):
    data = dataset(
        target_records=[
            make_record("12x100", cf_1163="12x1", mobile="old"),
            make_record("12x200", cf_1163="12x2", mobile="old"),
        ],
        change_messages=[
            make_change(5, "delete", "12x1"),
            make_change(6, "update", "12x2", phone="new"),
        ],
    )
    replica_stream(spark, data.path, out)
    write_rows(
        data.path,
        "change_messages",
        [
            make_change(1, "update", "12x1", phone="late"),
            make_change(2, "delete", "12x2"),
        ],
    )
    replica_stream(spark, data.path, out)

    (record,) = read_replica(spark, out).collect()
    populated_fields = {
        name: value for name, value in json.loads(record.record_json).items() if value
    }
    assert (record.origin, populated_fields) == (
        "new:12x2",
        {"phone": "new", "assigned_user_id": "19x1", "cf_1163": "12x2"},
    )


def test_replica_ids_are_stable_across_retries_and_never_reused(spark, dataset, out):
    def read_ids_by_origin():
        return dict(read_replica(spark, out).select("origin", "record_id").collect())

    data = dataset(
        change_messages=[make_change(i, "update", f"12x{i}") for i in range(20)]
    )
    replica_stream(spark, data.path, out)
    simulate_crash_before_commit(out)
    initial_ids = read_ids_by_origin()
    write_rows(
        data.path,
        "change_messages",
        [make_change(20 + i, "update", f"12x{2 * i}") for i in range(20)],
    )
    replica_stream(spark, data.path, out)

    assert (
        len(initial_ids) == 20 and initial_ids.items() <= read_ids_by_origin().items()
    )
    assert len(set(read_ids_by_origin().values())) == 30


def test_replica_warns_when_key_field_is_copied(spark, dataset, out):
    data = dataset()
    messages_df = stream_table(spark, data.path, "change_messages")
    target_df = read_table(spark, data.path, "target_records")
    with pytest.warns(KeyFieldConflict, match="Leads.lead_no"):
        start_replica(
            messages_df, target_df, Catalog.load(spark, data.path), out
        ).stop()


def test_replica_rejects_resume_with_different_key_fields(spark, dataset, out):
    data = dataset()
    replica_stream(spark, data.path, out)
    replication_config = {
        "modules": {
            "Cases": {"fieldsConsiderate": ["title"], "fieldsDoQuery": ["case_ref"]}
        }
    }
    with pytest.raises(ValueError, match="cannot resume"):
        replica_stream(spark, data.path, out, replication=replication_config)


def test_id_from_create_reply_is_valid_in_later_requests(spark, dataset, out):
    create_request = make_request(1, "save_topic", value={"lastname": "Doe"})
    data = dataset(request_messages=[create_request])
    (reply,) = request_stream(spark, data.path, out).collect()
    new_id = json.loads(reply.out_value)["id"]

    revise_request = make_request(2, "update_topic", value={"id": new_id, "phone": "1"})
    write_rows(
        data.path,
        "request_messages",
        [create_request, revise_request, get(3, "lastname", new_id)],
    )
    replies = sorted(
        request_stream(spark, data.path, out).collect(), key=lambda row: row.offset_no
    )
    assert [(row.offset_no, row.out_topic) for row in replies] == [
        (offset, "notify_topic") for offset in (1, 2, 3)
    ]
    record = json.loads(replies[2].out_value)
    assert record == {
        "id": new_id,
        "lastname": "Doe",
        "phone": "1",
        "assigned_user_id": "19x5",
    }


def test_index_replays_subsequent_patches_on_late_put(spark, dataset, out):
    data = dataset(
        index_operations=[
            make_index_operation(1, "delete", "d"),
            make_index_operation(2, "patch", "d", {"seat": None, "status": "lost"}),
            make_index_operation(4, "patch", "d", {"seat": {"row": 2}}),
        ]
    )
    assert index_stream(spark, data.path, out).isEmpty()
    write_rows(
        data.path,
        "index_operations",
        [make_index_operation(3, "put", None, {"id": "d", "seat": {"number": 7}})],
    )
    index_stream(spark, data.path, out)
    assert json.loads(read_index(spark, out).first().doc_json) == {
        "id": "d",
        "seat": {"number": 7, "row": 2},
    }


def test_late_request_merges_two_sessions(spark, dataset, out):
    data = dataset(
        request_messages=[
            make_request(1, "get_topic", seconds=0),
            make_request(2, "save_topic", seconds=3600),
        ]
    )
    assert request_session_stream(spark, data.path, out).count() == 2
    write_rows(
        data.path, "request_messages", [make_request(3, "update_topic", seconds=1800)]
    )
    assert collect_row_counts(request_session_stream(spark, data.path, out)) == {
        ("19x5", timestamp_at(0), timestamp_at(3600), 1, 1, 1): 1
    }


def test_reads_file_with_old_modification_time(spark, dataset, out):
    data = dataset(source_changes=[(1, "12x1", timestamp_at(0), True, None)])
    run_job(spark, "capture_stream", data, out)
    write_rows(data.path, "source_changes", [(2, "12x1", timestamp_at(0), True, None)])
    os.utime(max(Path(data.path, "source_changes.parquet").iterdir()), (0, 0))
    assert sorted(
        row.seq for row in run_job(spark, "capture_stream", data, out).rows
    ) == [1, 2]


def test_consumer_groups_have_independent_offsets_and_logs(spark, dataset, out):
    # The session ID is a dummy value, not a real credential.
    data = dataset(
        request_messages=[make_request(1, "get_topic", sessionID="made-up-secret")]
    )
    topic_trace_stream(spark, data.path, out, topics="get_topic", group="early")
    write_rows(
        data.path,
        "request_messages",
        [make_request(2, "get_topic"), make_request(3, "save_topic")],
    )
    for group, expected_batches in ("early", 2), ("late", 1):
        assert (
            topic_trace_stream(
                spark, data.path, out, topics="get_topic", group=group
            ).count()
            == 2
        )
        assert len(list(Path(out, group, "log").iterdir())) == expected_batches
        log_text = "".join(
            path.read_text() for path in Path(out, group, "log").glob("*/*.txt")
        )
        assert '"sessionID": "***"' in log_text and "made-up-secret" not in log_text
