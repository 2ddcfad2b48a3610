"""Tests for rerunning batch jobs on additional input or on their own output."""

import json

import pytest

from syncline.sources.cursors import EPOCH_SECONDS, Cursor
from tests.rows import timestamp_at, make_command
from tests.sequential import replication
from tests.support import (
    assert_matches_reference,
    read_output,
    run_job,
    write_dataset,
    write_rows,
)


@pytest.mark.parametrize(
    ("job_name", "table"),
    [
        ("sync_publish", "sync_responses"),
        ("topic_publish", "outbox_messages"),
        ("sync_export", "sync_responses"),
    ],
)
def test_incremental_rerun_produces_no_duplicates(
    job_name, table, spark, odd, dataset, out
):
    data = dataset(**odd.tables | {table: odd.tables[table][::2]})
    run_job(spark, job_name, data, out)
    write_rows(data.path, table, odd.tables[table][1::2])
    assert_matches_reference(job_name, run_job(spark, job_name, data, out), odd)


def test_failed_polls_do_not_advance_cursor(spark, dataset, out):
    data = dataset(
        sync_responses=[
            (1, timestamp_at(0), "0", '{"success":false}'),
            (2, timestamp_at(1), "0", None),
        ]
    )
    assert not run_job(spark, "sync_publish", data, out).rows
    assert Cursor(spark, f"{out}/cursor", EPOCH_SECONDS).load().position is None
    assert {row["sync_no"]: row["reason"] for row in read_output(out, "failed")} == {
        1: "refused",
        2: "no_response",
    }


def test_scans_neither_overlap_nor_leave_gaps(spark, dataset, out):
    def scan(**settings):
        return sorted(
            row[:2] for row in run_job(spark, "change_scan", data, out, **settings).rows
        )

    noon_epoch_seconds = 1580212800
    data = dataset(
        source_changes=[
            (seq, "12x1", timestamp_at(seconds), True, None)
            for seq, seconds in enumerate([0, 5, 7.5])
        ]
    )
    assert scan(start=noon_epoch_seconds, stops=[noon_epoch_seconds + 5]) == [
        (1, 1),
        (2, 2),
    ]
    write_rows(
        data.path, "source_changes", [(3, "12x1", timestamp_at(7.500001), True, None)]
    )
    assert scan(start=0, stops=[]) == [(1, 1), (2, 2), (3, 3)]


def test_record_create_is_idempotent_on_its_own_output(
    spark, run_on_sample, sample, dataset, out
):
    target_records = read_output(
        run_on_sample("record_create").out_dir, "target_records"
    )
    data = dataset(**sample.tables | {"target_records": target_records})
    assert not run_job(spark, "record_create", data, out).rows
    assert len(read_output(out, "target_records")) == len(target_records)


def test_different_create_with_same_command_number_is_not_deduplicated(
    spark, dataset, tmp_path, out
):
    data = dataset(write_commands=[make_command(1, "create", phone="1")])
    first_run = run_job(spark, "record_create", data, tmp_path / "first")
    tables = {"target_records": read_output(first_run.out_dir, "target_records")}
    data = write_dataset(
        tmp_path / "next",
        write_commands=[make_command(1, "create", phone="2")],
        **tables,
    )
    run_job(spark, "record_create", data, out)
    assert sorted(
        json.loads(row["record_json"])["phone"]
        for row in read_output(out, "target_records")
    ) == ["1", "2"]


def test_capture_resumes_exactly_where_backfill_ended(spark, dataset, tmp_path, out):
    data = dataset(
        source_changes=[(seq, "12x1", timestamp_at(seq), True, None) for seq in (1, 5)]
    )
    backfill_dir = run_job(spark, "replica_backfill", data, tmp_path / "load").out_dir
    write_rows(
        data.path,
        "source_changes",
        [
            (6, "12x1", timestamp_at(-(10**8)), True, None),
            (9, "12x2", timestamp_at(9), True, None),
        ],
    )
    assert sorted(
        row.seq
        for row in run_job(
            spark, "capture_stream", data, out, backfill_dir=backfill_dir
        ).rows
    ) == [6, 9]
    with pytest.raises(ValueError, match="no finished backfill"):
        run_job(spark, "capture_stream", data, out, backfill_dir=str(tmp_path))


def test_second_redrive_publishes_nothing(spark, odd, out):
    for _ in range(2):
        result = run_job(spark, "failed_write_redrive", odd, out)
    assert_matches_reference("failed_write_redrive", result, odd)
    assert (
        len(read_output(out, "topics"))
        == sum(row.verdict == "resend" for row in result.rows)
        > 0
    )


def test_backfill_is_idempotent(spark, run_on_sample, sample, dataset, out):
    def parse_records_by_id(records):
        return {row["record_id"]: json.loads(row["record_json"]) for row in records}

    target_records = read_output(
        run_on_sample("replica_backfill").out_dir, "target_records"
    )
    data = dataset(**sample.tables | {"target_records": target_records})
    assert not {row[2] for row in replication.replica_reconcile(data.tables)} & {
        "missing",
        "stale",
        "undeleted",
    }
    run_job(spark, "replica_backfill", data, out)
    assert parse_records_by_id(
        read_output(out, "target_records")
    ) == parse_records_by_id(target_records)


def test_log_compaction_preserves_replica_and_is_idempotent(
    spark, run_on_sample, sample, dataset, out
):
    compacted = run_on_sample("change_log_compaction")
    data = dataset(
        **sample.tables
        | {"change_messages": read_output(compacted.out_dir, "compacted_messages")}
    )
    assert sorted(replication.replica_stream(data.tables)) == sorted(
        replication.replica_stream(sample.tables)
    )
    assert sorted(run_job(spark, "change_log_compaction", data, out).rows) == sorted(
        compacted.rows
    )


def test_stream_quarantine_can_be_replayed_without_source_topic(
    spark, run_on_sample, sample, dataset, out
):
    quarantine_dir = f"{run_on_sample('replica_stream').out_dir}/quarantine"
    data_without_messages = dataset(module_settings=sample.tables["module_settings"])
    for _ in range(2):
        result = run_job(
            spark,
            "quarantine_replay",
            data_without_messages,
            out,
            quarantine_dir=quarantine_dir,
        )
        assert_matches_reference("quarantine_replay", result, sample)
