"""Tests for partition and offset assignment when appending messages to topic logs."""

import json
from collections import Counter
from datetime import datetime
from unittest import mock

import pytest

from syncline.functions.messages import broker_partition
from syncline.sources import folders
from syncline.sources.topic_logs import TopicLog
from tests.rows import timestamp_at, get, make_record
from tests.sequential.messaging import murmur2
from tests.sequential.values import sort_by, group_by, pick
from tests.support import read_output, collect_row_counts, run_job, write_rows


def make_messages_df(spark, *numbers):
    rows = [(number, "t", number % 2, "k", str(number)) for number in numbers]
    return spark.createDataFrame(
        rows,
        "number int, topic string, partition_no int, msg_key string, msg_value string",
    )


def test_broker_partition_matches_kafka_partitioner(spark):
    # The expected hashes come from Kafka's own test suite.
    assert [murmur2(key) - 2**32 for key in (b"21", b"foobar")] == [
        -973932308,
        -790332482,
    ]
    keys = [
        "21",
        "foobar",
        "default_key",
        "é😀",
        "\x00",
        "\xff" * 9,
        *("abcdefgh"[:length] for length in range(9)),
    ]
    partitions_df = spark.createDataFrame([[key] for key in keys], "key string").select(
        "key", broker_partition("key", 1_009)
    )
    assert dict(partitions_df.collect()) == {
        key: murmur2(key.encode()) % 2**31 % 1_009 for key in keys
    }


def test_append_preserves_existing_messages_and_keeps_timestamps_monotonic(
    spark, dataset, out
):
    existing_messages = [
        ("t", partition, 5, datetime(2999, 1, 1), None, "old") for partition in range(2)
    ]
    data = dataset(
        change_messages=existing_messages,
        outbox_messages=[(i, "t", f"k{i}", "new") for i in range(9)],
    )
    write_rows(
        data.path,
        "outbox_messages",
        [(9, "", "k", "v"), *((i, "t", f"k{i}", "new") for i in range(10, 19))],
    )
    run_job(spark, "topic_append_stream", data, out, files_per_batch=1)

    log = read_output(out, "log")
    assert Counter(row["msg_value"] for row in log) == {"old": 2, "new": 18}
    for partition, rows in group_by(
        sort_by(log, "offset_no"), lambda row: row["partition_no"]
    ).items():
        start_offset = 5 if partition < 2 else 0
        assert [row["offset_no"] for row in rows] == list(
            range(start_offset, start_offset + len(rows))
        )
        assert rows == sort_by(rows, "sent_at")
    assert [
        pick(row, "message_no", "reason") for row in read_output(out, "unsendable")
    ] == [(9, "empty_topic")]


@pytest.mark.parametrize(
    ("step", "order"), [("write_text", [0, 4, 2]), ("move_into", [0, 2, 4])]
)
def test_publisher_crash_and_retry_leave_no_offset_gaps_or_duplicates(
    step, order, spark, out
):
    first_publisher = TopicLog(spark, out, "first")
    second_publisher = TopicLog(spark, out, "second")
    first_publisher.publish(make_messages_df(spark, 0, 1), ["number"], 0)
    with mock.patch.object(
        folders, step, side_effect=OSError("a crash made up for the test")
    ), pytest.raises(OSError):
        first_publisher.publish(make_messages_df(spark, 2, 3), ["number"], 1)
    second_publisher.publish(make_messages_df(spark, 4, 5), ["number"], 0)
    for _ in range(2):
        TopicLog(spark, out, "first").publish(
            make_messages_df(spark, 2, 3), ["number"], 1
        )
    expected = [
        (partition, offset, number + partition)
        for offset, number in enumerate(order)
        for partition in (0, 1)
    ]
    assert collect_row_counts(
        first_publisher.read("number int").select("partition_no", "offset_no", "number")
    ) == Counter(expected)


def test_request_stream_consumes_redriven_messages(spark, dataset, tmp_path, out):
    def make_failed_call(call_no, topic, **element):
        command = json.dumps(
            {"elementType": "Contacts", "element": json.dumps(element)}
        )
        return (
            call_no,
            timestamp_at(call_no),
            topic,
            '{"module":"Contacts","userID":"19x5"}',
            command,
            '{"success":false}',
            1,
        )

    calls = [
        make_failed_call(call_no, "update_topic", id="12x1", phone=str(call_no))
        for call_no in (1, 2)
    ]
    calls.append(make_failed_call(3, "save_topic", phone="3"))
    data = dataset(
        service_calls=calls,
        target_records=[make_record("12x1")],
        request_messages=[get(7, "phone", "12x1")],
    )
    log_dir = f"{data.path}/request_messages.parquet"
    run_job(spark, "request_stream", data, out)
    for _ in range(2):
        run_job(
            spark, "failed_write_redrive", data, tmp_path / "redrive", log_dir=log_dir
        )
    replies = run_job(spark, "request_stream", data, out).rows

    assert sorted(
        (row.topic, row.offset_no, json.loads(row.out_value).get("phone"))
        for row in replies
    ) == [
        ("get_topic", 7, None),
        ("save_topic", 0, "3"),
        ("update_topic", 0, "1"),
        ("update_topic", 1, "2"),
    ]
    assert len(read_output(log_dir)) == 4
