"""Call a remote record service from Spark tasks using a caller-supplied client.

A response is *definitive* only if it is a JSON object with a boolean ``success``. Anything else, such as a
proxy error page or a truncated body, leaves the outcome unknown. Such a call is retried if its operation is
idempotent. Otherwise it is marked *in doubt* and is not resent until it is resolved manually.
"""

import json
import sys
import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, ExitStack, suppress
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CIRCUIT_OPEN = "circuit_open"
INTERRUPTED = "interrupted"
BUSY = "busy"

# Operations that leave records in the same state when executed twice in a row.
IDEMPOTENT_OPERATIONS = frozenset(
    {"upsert", "update", "revise", "delete", "query", "lookup", "retrieve"}
)

_ROWS_PER_BATCH = 1_000
_COOLDOWN_MULTIPLIER = 30
_MAX_CIRCUIT_PROBES = 3
_CALLS_PER_FILE = 100
_CHARS_PER_FILE = 1 << 18

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Call(NamedTuple):
    """A service request. ``command_id`` is stable across retries; the session defaults to the client's."""

    command_id: str
    operation: str | None
    parameters: dict[str, str]
    user_id: str | None
    session_id: str | None = None


class CallResult(NamedTuple):
    """The last response body of a call, with ``failure`` set unless that response was definitive."""

    attempts: int
    response_body: str | None
    failure: str | None
    is_in_doubt: bool = False


# Returns the response body. If there is no response, it raises or returns None. It may raise
# ConnectionRefusedError only if the request cannot have reached the service.
Send = Callable[[Call], str | None]

# Opens one client per task. The client handles authentication and session management.
Connect = Callable[[], AbstractContextManager[Send]]

# Takes a function that executes a call and a task's sorted rows, and yields the rows to log.
CallWorkflow = Callable[[Callable[[Call], CallResult], Iterator[dict]], Iterator[dict]]


@dataclass(frozen=True)
class ServiceClient:
    """Executes calls over parallel ``connections``, with up to ``attempts`` tries each and exponential backoff.

    A call is retried if it did not reach the service, if it was refused with one of the ``busy_codes``,
    or if it got no definitive response and its operation is listed in ``repeatable``.

    After ``trip_after`` consecutive failed calls, a connection's circuit breaker opens. It then sends only a
    few idempotent calls as probes, each after 30 times ``pause_seconds``, until one gets a definitive response.
    An outage therefore leaves at most ``trip_after`` commands per connection in doubt, and the rest unsent.

    Task journals are written through Arrow. Disable ``is_journaled`` for file systems that Arrow cannot
    access; any call not yet logged may then be repeated after a crash.
    """

    connect: Connect
    connections: int | None = None
    attempts: int = 3
    pause_seconds: float = 1.0
    trip_after: int | None = 10
    busy_codes: Collection[str] = ()
    repeatable: Collection[str] = IDEMPOTENT_OPERATIONS
    is_journaled: bool = True

    def run(
        self,
        rows: DataFrame,
        partition_by: list[str],
        order: list[str],
        workflow: CallWorkflow,
        schema: str,
        journal_uri: str,
    ) -> DataFrame:
        """Lazily run ``workflow``, sending rows with the same ``partition_by`` key over one connection in ``order``.

        Each task journals its calls under ``journal_uri``. If Spark reruns the task, it replays the
        journaled results instead of repeating the calls.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ExitStack() as exit_stack:
                connection = _RetryingConnection(self, exit_stack)
                if self.is_journaled:
                    connection = _TaskJournal(
                        f"{journal_uri}/task-{TaskContext.get().partitionId()}",
                        connection,
                    )
                    exit_stack.callback(connection.flush)
                results = workflow(connection.call, _iter_rows(batches))
                while chunk := list(islice(results, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        num_partitions = (
            self.connections or rows.sparkSession.sparkContext.defaultParallelism
        )
        return (
            rows.repartition(num_partitions, *partition_by)
            .sortWithinPartitions(*order)
            .mapInArrow(process_partition, schema)
        )


def parse_response(body: str | None) -> tuple[str, dict]:
    """Return the outcome, as named by ``responses.with_outcome``, and the payload. Numbers are kept as bytes."""

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a member is named twice")
        return obj

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if body is None:
        return "no_response", {}
    try:
        number_parsers = {
            "parse_int": str.encode,
            "parse_float": str.encode,
            "parse_constant": reject_constant,
        }
        payload = json.loads(
            body, object_pairs_hook=reject_duplicate_keys, **number_parsers
        )
    except (ValueError, RecursionError):
        return "unreadable", {}
    match payload:
        case {"success": bool(success)}:
            return "ok" if success else "refused", payload
        case dict():
            return "no_flag", payload
    return "unreadable", {}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting in small chunks to bound memory use regardless of Spark's batch size."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


class _RetryingConnection:
    """A lazily opened connection with retries and a circuit breaker."""

    def __init__(self, client: ServiceClient, exit_stack: ExitStack):
        self._courier = client
        self._exits = exit_stack
        self._send = None
        self._failed_in_a_row = 0

    def can_repeat(self, request: Call) -> bool:
        return request.operation in self._courier.repeatable

    def admits(self, request: Call) -> bool:
        return not self._is_open() or (
            self.can_repeat(request)
            and not self._is_open(after_probes=_MAX_CIRCUIT_PROBES)
        )

    def call(self, request: Call) -> CallResult:
        if not self.admits(request):
            return CallResult(0, None, CIRCUIT_OPEN)
        if self._is_open():
            time.sleep(_COOLDOWN_MULTIPLIER * self._courier.pause_seconds)

        for attempt in count(1):
            body, failure, may_have_executed = self._try(request)
            is_in_doubt = may_have_executed and not self.can_repeat(request)
            if failure is None or is_in_doubt or attempt >= self._courier.attempts:
                self._failed_in_a_row = (
                    0 if failure is None else self._failed_in_a_row + 1
                )
                return CallResult(attempt, body, failure, is_in_doubt)
            time.sleep(self._courier.pause_seconds * 2 ** (attempt - 1))

    def _is_open(self, after_probes: int = 0) -> bool:
        failure_threshold = self._courier.trip_after
        return (
            failure_threshold is not None
            and self._failed_in_a_row >= failure_threshold + after_probes
        )

    def _try(self, request: Call) -> tuple[str | None, str | None, bool]:
        """Send once and return the body, any failure, and whether the request may have executed despite it."""
        try:
            self._send = self._send or self._exits.enter_context(
                self._courier.connect()
            )
            body = self._send(request)
        except Exception as error:
            return (
                None,
                type(error).__name__,
                self._send is not None
                and not isinstance(error, ConnectionRefusedError),
            )
        match parse_response(body):
            case "refused", {"error": {"code": str(code)}} if (
                code in self._courier.busy_codes
            ):
                return body, BUSY, False
            case "ok" | "refused", _:
                return body, None, False
            case outcome, _:
                return body, outcome, True


class _TaskJournal:
    """A write-ahead log of one task's calls, stored as small JSON Lines files that survive task failure.

    A non-idempotent call is logged as in doubt before it is sent. Results are flushed with the next such
    entry, or every 100 calls. A killed task therefore leaves at most one additional call in doubt, and at
    most 100 idempotent calls to be resent in their original order.

    The log is append-only, and a call's result supersedes its in-doubt entry. An entry truncated by a crash
    is ignored: either the call had not been sent yet, or it is treated like any call whose response was lost.
    """

    def __init__(self, uri: str, connection: _RetryingConnection):
        self._files, self._folder = FileSystem.from_uri(uri)
        self._files.create_dir(self._folder)
        self._line, self._earlier = connection, _JournalIndex(self._files, self._folder)
        self._start_file()

    def call(self, request: Call) -> CallResult:
        if result := self._earlier.find(request.command_id):
            return result
        if not self._line.admits(request):
            return self._line.call(request)
        if not self._line.can_repeat(request):
            self._note(request, CallResult(1, None, INTERRUPTED, is_in_doubt=True))
            self.flush()
        result = self._line.call(request)
        self._note(request, result)
        self._n_calls += 1
        if self._n_calls >= _CALLS_PER_FILE or self._chars >= _CHARS_PER_FILE:
            self.flush()
            self._start_file()
        return result

    def flush(self) -> None:
        """Append buffered entries. Non-local file systems may not support appends, so the file is replaced there."""
        if self._n_written == len(self._lines):
            return
        path = f"{self._folder}/{self._name}.json"
        if isinstance(self._files, LocalFileSystem):
            # A network mount only flushes to its server when the file is closed.
            with self._files.open_append_stream(path, compression=None) as stream:
                stream.write("".join(self._lines[self._n_written :]).encode())
        else:
            temp_path = f"{self._folder}/.{self._name}.draft"
            with self._files.open_output_stream(temp_path) as stream:
                stream.write("".join(self._lines).encode())
            self._files.move(temp_path, path)
        self._n_written = len(self._lines)

    def _note(self, request: Call, result: CallResult) -> None:
        self._lines.append(
            json.dumps({"command_id": request.command_id, **result._asdict()}) + "\n"
        )
        self._chars += len(self._lines[-1])

    def _start_file(self) -> None:
        self._name, self._lines = uuid.uuid4().hex, []
        self._n_calls = self._n_written = self._chars = 0


class _JournalIndex:
    """An index of calls journaled by earlier task attempts. It uses 16 bytes per call; results stay on disk.

    Calls can be looked up in any order. Lookups in the original call order load each file once.
    """

    def __init__(self, filesystem: FileSystem, folder: str):
        paths = [
            file.path
            for file in filesystem.get_file_info(FileSelector(folder))
            if file.extension == "json"
        ]
        self._load = lru_cache(maxsize=2)(
            lambda file_no: _read_journal_file(filesystem, paths[file_no])
        )
        entries = (
            (hash(command_id), file_no)
            for file_no in range(len(paths))
            for command_id in self._load(file_no)
        )
        hashes, file_nos = np.fromiter(entries, (np.int64, 2)).T
        sort_indices = hashes.argsort()
        self._hashes = hashes[sort_indices]
        self._file_nos = file_nos[sort_indices]

    def find(self, command_id: str) -> CallResult | None:
        start = bisect_left(self._hashes, hash(command_id))
        end = bisect_right(self._hashes, hash(command_id))
        for file_no in self._file_nos[start:end].tolist():
            if result := self._load(file_no).get(command_id):
                return result
        return None


def _read_journal_file(filesystem: FileSystem, path: str) -> dict[str, CallResult]:
    """Return the last complete entry for each call in a journal file."""
    entries = []
    with filesystem.open_input_stream(path) as stream:
        for line in stream.read().splitlines():
            with suppress(json.JSONDecodeError):
                entries.append(json.loads(line))
    return {entry.pop("command_id"): CallResult(**entry) for entry in entries}
