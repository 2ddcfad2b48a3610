"""Per-task workflows that call the record service. Each public function is a ``clients.CallWorkflow``."""

import sys
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle

from syncline.operators.clients import CallResult, Call, parse_response

HELD_BACK = "held_back"
BAD_RESULT = "bad_result"
LOOKUP = "lookup"

# Ranks a newly created replica after all replicas that already existed in the service.
NEW_REPLICA_RANK = 2**63 - 1

Caller = Callable[[Call], CallResult]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def send_each(call: Caller, commands: Iterator[dict]) -> Iterator[dict]:
    """Send every command, regardless of earlier failures."""
    for command in commands:
        yield command | call(_build_command_call(command))._asdict()


def send_commands(call: Caller, commands: Iterator[dict]) -> Iterator[dict]:
    """Send each command, unless an earlier one in its ``lane`` got no definitive response."""
    blocked_lanes = set()
    for command in commands:
        result = (
            CallResult(0, None, HELD_BACK)
            if command["lane"] in blocked_lanes
            else call(_build_command_call(command))
        )
        if result.failure:
            blocked_lanes.add(command["lane"])
        yield command | result._asdict()


def send_lookups(call: Caller, keys: Iterator[dict]) -> Iterator[dict]:
    """Yield a row for each of a key's first ``wanted`` replicas, or one row if the lookup fails or finds none."""
    for key in keys:
        ids, failure = _parse_lookup_ids(
            call(
                _build_lookup_call(
                    "lookup/{module_name}/{source_id}".format_map(key), key
                )
            )
        )
        matches = [
            {"place": rank, "target_id": target_id}
            for rank, target_id in enumerate(ids[: key["wanted"]], 1)
        ]
        yield from (key | row for row in matches or [{"lookup_failure": failure}])


def send_changes(call: Caller, rows: Iterator[dict]) -> Iterator[dict]:
    """Send each source record's changes and track its replicas, stopping at that record's first failure.

    A record's rows list the ``place`` (rank) and ``target_id`` of its first replicas, followed by its changes.
    A change's ``settled`` column holds definitive responses from earlier attempts; those calls are not resent.
    A result has a ``place`` if the replica at that rank was created or no longer exists.
    """
    for _, record_rows in groupby(rows, itemgetter("module_name", "source_id")):
        replicas = deque()
        for row in record_rows:
            if row["op_name"] is None:
                replicas.append((row["place"], row["target_id"]))
                continue
            results = list(
                (_delete if row["element_json"] is None else _upsert)(
                    call, row, replicas
                )
            )
            yield from results
            if results and results[-1]["failure"]:
                break


def _upsert(call: Caller, change: dict, replicas: deque) -> Iterator[dict]:
    request = _build_change_call(
        change, element=change["element_json"], searchOn=change["search_on"]
    )
    result = _send_once(call, change, request)
    outcome, payload = parse_response(result["response_body"])
    if outcome == "ok" and not replicas:
        result |= {
            "place": NEW_REPLICA_RANK,
            "made_id": _extract_id(payload.get("result")),
        }
        replicas.append((NEW_REPLICA_RANK, result["made_id"]))
    yield result


def _delete(call: Caller, change: dict, replicas: deque) -> Iterator[dict]:
    """Delete the first replica, looking up its id if the upsert response did not include one."""
    if not replicas:
        return
    rank, target_id = replicas[0]
    if target_id is None:
        lookup_result = _send_once(
            call, change, _build_lookup_call(f"{change['command_id']}/{LOOKUP}", change)
        )
        ids, failure = _parse_lookup_ids(
            CallResult(*(lookup_result[name] for name in CallResult._fields))
        )
        yield lookup_result | {
            "failure": failure,
            "place": None if ids or failure else replicas.popleft()[0],
        }
        if not ids:
            return
        target_id = ids[0]
    result = _send_once(call, change, _build_change_call(change, id=target_id)) | {
        "target_id": target_id,
        "search_on": None,
    }
    if parse_response(result["response_body"])[0] == "ok":
        replicas.popleft()
        result["place"] = rank
    yield result


def _send_once(call: Caller, change: dict, request: Call) -> dict:
    cached_body = dict(change["settled"] or ()).get(request.command_id)
    result = call(request) if cached_body is None else CallResult(0, cached_body, None)
    return (
        change
        | result._asdict()
        | {"command_id": request.command_id, "op_name": request.operation}
    )


def _build_command_call(command: dict) -> Call:
    parameters = dict(command["parameters"])
    return Call(
        command["command_id"],
        command["op_name"],
        parameters,
        command["user_id"],
        command.get("session_id"),
    )


def _build_change_call(change: dict, **extra_parameters: str) -> Call:
    parameters = {"elementType": change["module_name"], **extra_parameters}
    return Call(
        change["command_id"], change["op_name"], parameters, change["sent_user"]
    )


def _build_lookup_call(command_id: str, key: dict) -> Call:
    """Build a lookup call, passing the source id as a separate parameter to prevent query injection."""
    parameters = {
        "elementType": key["module_name"],
        "searchOn": key["search_on"],
        "value": key["source_id"],
    }
    return Call(command_id, LOOKUP, parameters, key["sent_user"])


def _parse_lookup_ids(result: CallResult) -> tuple[list[str], str | None]:
    """Return the matched ids and any failure. Only a successful response with an empty list means no match."""
    outcome, payload = parse_response(result.response_body)
    if result.failure or outcome != "ok":
        return [], result.failure or outcome
    records = payload.get("result")
    ids = (
        [_extract_id(record) for record in records]
        if isinstance(records, list)
        else [None]
    )
    return ([], BAD_RESULT) if None in ids else (ids, None)


def _extract_id(record: object) -> str | None:
    match record:
        case {"id": str(record_id)}:
            return record_id
    return None
