"""A streaming source that polls live applications for changes through a caller-supplied client.

Each source has a cursor. All cursors are checkpointed together in a versioned table, whose version is the
stream offset. A micro-batch polls from one version, and the next batch cannot start until the sink has
published the responses and saved the updated cursors. Each file of the table is read by one task, so
neither cursors nor responses pass through the driver.
"""

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from syncline.operators.clients import parse_response

# A cursor is null until its source's first successful poll. Only sources with is_listed set are polled.
CURSOR_SCHEMA = "poller string, polls bigint, cursor bigint, is_listed boolean"
POLL_SCHEMA = (
    "poller string, poll_no bigint, sync_no bigint, polled_at timestamp_ntz, sent_cursor bigint, next_cursor bigint,"
    " response_body string, reason string"
)

_EPOCH = datetime(1970, 1, 1)
_POLLS_PER_BATCH = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PollRequest(NamedTuple):
    """A request for a source's changes after ``cursor`` (epoch seconds). ``poll_no`` starts at 1 for each source."""

    poller: str
    poll_no: int
    cursor: int


class PollResponse(NamedTuple):
    """A poll response. ``polled_at`` (UTC) defaults to the time just before the call, so no changes are missed."""

    response_body: str | None
    polled_at: datetime | None = None
    sync_no: int | None = None


# Opens one client per task. The client raises if it gets no response, and returns None if a source is not due.
ConnectSources = Callable[
    [], AbstractContextManager[Callable[[PollRequest], PollResponse | None]]
]


def stream_polls(
    spark: SparkSession,
    connect: ConnectSources,
    cursors: str,
    start: int,
    per_round: int,
) -> DataFrame:
    """Stream one row per poll, with a ``reason`` on failure. Each batch polls every source up to ``per_round`` times.

    ``cursors`` is the URI of the folder of ``save-N`` cursor tables. A source without a cursor begins at ``start``.
    Evaluating a batch sends its requests, so the sink must write it once and then work from the written data.
    """
    format_name = f"polls_{uuid.uuid4().hex}"

    class PollDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return POLL_SCHEMA

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _PollReader(
                connect, cursors, start, per_round, to_arrow_schema(schema)
            )

    spark.dataSource.register(PollDataSource)
    return spark.readStream.format(format_name).load()


class _PollReader(DataSourceStreamReader):
    def __init__(
        self,
        connect: ConnectSources,
        cursors: str,
        start: int,
        per_round: int,
        schema: pa.Schema,
    ):
        self._connect = connect
        self._cursors = cursors
        self._schema = schema
        self._start, self._per_round = start, per_round

    def initialOffset(self) -> dict:
        return {"save": 0}

    def latestOffset(self) -> dict:
        fs, root = FileSystem.from_uri(self._cursors)
        versions = (
            int(info.base_name.removeprefix("save-"))
            for info in fs.get_file_info(FileSelector(root))
        )
        committed = (
            n
            for n in sorted(versions, reverse=True)
            if fs.get_file_info(f"{root}/save-{n}/_SUCCESS").is_file
        )
        return {"save": next(committed, 0)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        fs, root = FileSystem.from_uri(self._cursors)
        file_infos = fs.get_file_info(FileSelector(f"{root}/save-{end['save']}"))
        return [
            InputPartition(info.path)
            for info in file_infos
            if info.extension == "parquet"
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(self._cursors)
        with pq.ParquetFile(
            partition.value, filesystem=fs
        ) as cursor_file, ExitStack() as stack:
            get_client = cache(lambda: stack.enter_context(self._connect()))
            sources = (
                row
                for batch in cursor_file.iter_batches()
                for row in batch.to_pylist()
                if row["is_listed"]
            )
            polls = (
                row
                for source in sources
                for row in self._poll(source, lambda request: get_client()(request))
            )
            while chunk := list(islice(polls, _POLLS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, self._schema)

    def _poll(
        self, source: dict, send_request: Callable[[PollRequest], PollResponse | None]
    ) -> Iterator[dict]:
        """Poll one source. If the client raises, emit a failed poll and stop polling the source for this batch."""
        cursor = self._start if source["cursor"] is None else source["cursor"]
        for poll_no in range(
            source["polls"] + 1, source["polls"] + self._per_round + 1
        ):
            request = PollRequest(source["poller"], poll_no, cursor)
            now = datetime.now(UTC).replace(tzinfo=None)
            row = request._asdict() | {
                "sync_no": poll_no,
                "polled_at": now,
                "sent_cursor": cursor,
                "next_cursor": cursor,
            }
            try:
                response = send_request(request)
            except Exception as error:
                yield row | {"reason": type(error).__name__}
                return
            if response is None:
                return
            row |= {
                name: value
                for name, value in response._asdict().items()
                if value is not None
            }
            if (reason := _get_failure_reason(response.response_body)) is None:
                cursor = (row["polled_at"] - _EPOCH) // timedelta(seconds=1)
            yield row | {"next_cursor": cursor, "reason": reason}


def _get_failure_reason(body: str | None) -> str | None:
    outcome, payload = parse_response(body)
    if outcome != "ok":
        return outcome
    return "no_result" if payload.get("result") is None else None
