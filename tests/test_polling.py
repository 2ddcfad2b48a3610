"""Tests for polling sources with a user-supplied client, and for per-source catalogs."""

import json
import time
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from syncline.catalog import Catalog
from syncline.defaults import CAPTURE_START, FALLBACK_START
from syncline.sources.polls import PollResponse
from syncline.sources.topics import TopicFolder
from syncline.streaming.polling import SourceCursors, start_polling
from tests.rows import timestamp_at
from tests.sequential.source import source_poll_stream
from tests.sequential.values import sort_by, group_by
from tests.services import BAD_GATEWAY_BODY, success_response
from tests.support import (
    assert_result,
    simulate_crash_before_commit,
    read_output,
    collect_row_counts,
    run_job,
)

NOON_EPOCH_SECONDS = 1580212800


def make_replay_client(polls, log_path):
    """Build a fake client that replays each source's responses in order and logs the polls it serves.

    The source named ``down`` always times out.
    """
    polls_by_source = dict(
        group_by(sort_by(polls, "sync_no"), lambda row: row["poller"])
    )

    @contextmanager
    def connect():
        with open(log_path, "ab", buffering=0) as log_file:

            def handle_poll(poll):
                if poll.poller == "down":
                    raise TimeoutError
                if poll.poll_no > len(polls_by_source[poll.poller]):
                    return None
                log_file.write(f"{json.dumps(poll)}\n".encode())
                return PollResponse(
                    *map(
                        polls_by_source[poll.poller][poll.poll_no - 1].get,
                        PollResponse._fields,
                    )
                )

            yield handle_poll

    return connect


def make_poll(sync_no, poller, body, **overrides):
    return {
        "sync_no": sync_no,
        "poller": poller,
        "polled_at": timestamp_at(sync_no),
        "response_body": body,
    } | overrides


def read_cursors(spark, out):
    return dict(
        SourceCursors(spark, f"{out}/cursors")
        .read()
        .select("poller", "cursor")
        .collect()
    )


def test_no_polls_are_lost_or_repeated_across_rounds_and_restarts(
    spark, odd, sample, dataset, tmp_path, out
):
    polls = odd.tables["sync_polls"] + [
        row | {"poller": "main"} for row in sample.tables["sync_responses"]
    ]
    data = dataset(sync_polls=polls)
    log_path = tmp_path / "polls"
    settings = {"connect": make_replay_client(polls, log_path), "connections": 3}
    run_job(spark, "source_poll_stream", data, out, polls_per_round=7, **settings)
    simulate_crash_before_commit(out)
    for _ in range(2):
        result = run_job(
            spark, "source_poll_stream", data, out, polls_per_round=1_000, **settings
        )

    expected = list(source_poll_stream(data.tables))
    assert_result("source_poll_stream", result, expected)
    received = sorted(
        (poller, cursor)
        for poller, _, cursor in map(json.loads, log_path.read_text().splitlines())
    )
    assert received == sorted((row[2], row[4]) for row in expected if row[1] <= 1)
    assert len(read_output(out, "failed")) == sum(not row[3] for row in expected)


def test_cursor_advances_only_after_successful_poll_is_published(
    spark, dataset, tmp_path, out
):
    polls = [
        make_poll(1, "a", success_response({"deleted": ["12x1"]})),
        make_poll(2, "b", BAD_GATEWAY_BODY),
        make_poll(3, "a", success_response(None)),
    ]
    data = dataset()
    settings = {
        "connect": make_replay_client(polls, tmp_path / "polls"),
        "connections": 1,
    }
    with mock.patch.object(TopicFolder, "publish", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        run_job(
            spark,
            "source_poll_stream",
            data,
            out,
            sources=["down", "a", "b"],
            **settings,
        )
    assert read_cursors(spark, out) == dict.fromkeys(["a", "b", "down"])

    run_job(
        spark, "source_poll_stream", data, out, sources=["down", "a", "b"], **settings
    )
    rows = run_job(
        spark,
        "source_poll_stream",
        data,
        out,
        sources=["down", "a"],
        start=None,
        **settings,
    ).rows
    assert read_cursors(spark, out) == {
        "a": NOON_EPOCH_SECONDS + 1,
        "b": None,
        "down": None,
    }
    assert sorted((row.poller, row.sent_cursor, row.record_id) for row in rows) == [
        ("a", CAPTURE_START, "12x1"),
        ("a", NOON_EPOCH_SECONDS + 1, None),
        ("b", CAPTURE_START, None),
        ("down", FALLBACK_START, None),
        ("down", CAPTURE_START, None),
    ]
    assert {row["reason"] for row in read_output(out, "failed")} == {
        "unreadable",
        "no_result",
        "TimeoutError",
    }


def test_running_stream_uses_previous_poll_start_time_as_cursor(
    spark, dataset, tmp_path, out
):
    polls = [
        make_poll(
            sync_no,
            "a",
            success_response({"deleted": [f"12x{sync_no}"]}),
            polled_at=None,
        )
        for sync_no in range(3)
    ]
    topics = TopicFolder(spark, f"{out}/topics")
    log_path = tmp_path / "polls"
    start_time = int(time.time())
    sources_df = spark.sql("SELECT 'a' AS poller")
    catalog = Catalog.load(spark, dataset().path)
    query = start_polling(
        sources_df,
        make_replay_client(polls, log_path),
        catalog,
        topics,
        out,
        connections=1,
        period="0 seconds",
    )
    try:
        while len(query.recentProgress) < 3 and time.time() < start_time + 120:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert collect_row_counts(topics.read("poll_no bigint, record_id string")) == {
        (n + 1, f"12x{n}"): 1 for n in range(3)
    }
    first_cursor, *later_cursors = (
        cursor for *_, cursor in map(json.loads, log_path.read_text().splitlines())
    )
    assert (
        first_cursor == CAPTURE_START
        and start_time <= later_cursors[0] <= later_cursors[1] <= time.time()
    )


def test_capture_and_polling_use_per_source_catalogs(spark, dataset, tmp_path, out):
    def make_describe_response(describe_no, poller, *modules):
        result = {
            f"m{n}": {"name": name, "idPrefix": prefix}
            for n, (name, prefix) in enumerate(modules)
        }
        return describe_no, poller, timestamp_at(0), "", success_response(result)

    responses = [
        make_describe_response(1, "a", ("Contacts", "12")),
        make_describe_response(
            2, "a", ("Contacts", "7"), ("Contacts", "8"), ("Cases", "12")
        ),
        make_describe_response(3, "a", ("Contacts", "9"), ("Accounts", "9")),
        make_describe_response(4, "b", ("Accounts", "7")),
        (5, "b", timestamp_at(0), "", BAD_GATEWAY_BODY),
    ]
    ids = ["7x1", "8x1", "9x1", "12x1"]
    polls = [
        make_poll(sync_no, poller, success_response({"deleted": ids}))
        for sync_no, poller in enumerate("abc")
    ]
    changes = [
        (seq, record_id, timestamp_at(0), True, None)
        for seq, record_id in enumerate(ids)
    ]
    data = dataset(
        describe_responses=responses, source_changes=changes, sync_polls=polls
    )
    catalog_dir = run_job(
        spark, "describe_catalog", data, tmp_path / "described"
    ).out_dir
    rejected = read_output(catalog_dir, "answers", "verdict=rejected")
    assert {row["describe_no"]: row["reason"] for row in rejected} == {
        3: "repeated_prefix",
        5: "unreadable",
    }

    captured = run_job(
        spark,
        "capture_stream",
        data,
        tmp_path / "captured",
        catalog_dir=catalog_dir,
        poller="a",
    ).rows
    assert sorted(row.record_id for row in captured) == ["7x1", "8x1"]
    connect = make_replay_client(polls, tmp_path / "polls")
    polled = run_job(
        spark, "source_poll_stream", data, out, connect=connect, catalog_dir=catalog_dir
    ).rows
    assert sorted(
        (row.poller, row.record_id, json.loads(row.msg_key)["module"]) for row in polled
    ) == [
        ("a", "7x1", "Contacts"),
        ("a", "8x1", "Contacts"),
        ("b", "7x1", "Accounts"),
    ]
    assert read_output(out, "undescribed") == [{"poller": "c"}]


def test_sources_are_polled_in_name_order_and_one_connection_fans_out_to_many_tasks(
    spark, configure, dataset, tmp_path, out
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [f"source {n}" for n in range(20)] + ["busy"] * 40
    polls = [
        make_poll(n, name, success_response({"deleted": ["12x1"]}), since_text="0")
        for n, name in enumerate(names)
    ]
    data = dataset(sync_polls=polls)
    log_path = tmp_path / "polls"
    run_job(
        spark,
        "source_poll_stream",
        data,
        out,
        connect=make_replay_client(polls, log_path),
        connections=1,
        polls_per_round=40,
    )
    assert [
        json.loads(line)[0] for line in log_path.read_text().splitlines()
    ] == sorted(names)
    rows_per_file = collect_row_counts(
        spark.read.parquet(f"{out}/topics")
        .filter("poller = 'busy'")
        .select("_metadata.file_name")
    )
    assert rows_per_file.total() == 40 and len(rows_per_file) > 1
