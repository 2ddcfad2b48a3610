"""Sequential reference implementations for the jobs that consume the request topics."""

import re
from datetime import timedelta

from tests.sequential.values import (
    parse_json_object,
    to_compact_json,
    get_field_text,
    parse_fields,
    flatten_populated_fields,
    group_by,
    deduplicate_and_sort_messages,
    to_millis,
    modules,
    pick,
    parse_timestamp,
    filter_writable_fields,
    stored_records,
)

KINDS = {
    "get_topic": "get",
    "save_topic": "create",
    "signed_topic": "create",
    "update_topic": "revise",
}
ORDERS = {"orderTickets": "Ticket", "orderAbbonamenti": "Abbonamento"}
CREATE_OPS = {
    "cbManifestazioni": "createManifestation",
    "cbAbbonamenti": "createAbbonamento",
}
KEY_FIELDS = ("username", "module", "userID", "nameOrId", "nameOrIdFieldName", "date")
POSITION = ("topic", "partition_no", "offset_no")


def _rejection_reason(tables, request):
    is_get = request["kind"] == "get"
    lookup_field = request["nameOrIdFieldName"]
    if request["key"] is None:
        return "Bad key"
    if not request["module"] or (is_get and not lookup_field):
        return "Miss module field"
    if is_get and not request["nameOrId"]:
        return "Miss nameOrId field"
    if not is_get and request["value"] is None:
        return "Bad value"
    if (
        is_get
        and request["date"]
        and not parse_timestamp(request["date"], bare_date=True)
    ):
        return "Bad date"
    settings = modules(tables).get(request["table"])
    if not settings or (is_get and lookup_field not in settings["field_names"]):
        return f"Error on: {request['module']}"
    return None


def read_requests(tables):
    for row in deduplicate_and_sort_messages(tables["request_messages"], *KINDS):
        key, kind = parse_json_object(row["msg_key"]), KINDS[row["topic"]]
        module = get_field_text(key, "module")
        create_op = (
            "createTitoli" if module in ORDERS else CREATE_OPS.get(module, "create")
        )
        request = row | {name: get_field_text(key, name) for name in KEY_FIELDS}
        request |= {
            "key": key,
            "kind": kind,
            "value": None if kind == "get" else parse_json_object(row["msg_value"]),
            "table": "cbElencoTitoli" if module in ORDERS else module,
            "write_name": ORDERS.get(module, module),
            "op": {"get": "query", "revise": "revise", "create": create_op}[kind],
            "is_ticket": kind == "create" and module in ORDERS,
        }
        yield request | {"reason": _rejection_reason(tables, request)}


def enrich_payload(request):
    return request["value"] | {
        "assigned_user_id": request["userID"],
        "element_type": request["write_name"],
    }


def _command(request):
    if request["module"] and request["value"] is not None:
        return to_compact_json(
            {
                "elementType": request["write_name"],
                "element": to_compact_json(enrich_payload(request)),
            }
        )
    return None


def valid(tables, *kinds):
    return [
        request
        for request in read_requests(tables)
        if request["kind"] in kinds and not request["reason"]
    ]


def _routed_requests(tables):
    return [request for request in read_requests(tables) if request["module"]]


class RecordService:
    """In-memory store of target records that processes requests sequentially."""

    def __init__(self, tables):
        self.tables = tables
        self.store = stored_records(tables)
        self.rows = {
            pick(row, "module_name", "record_id"): row
            for row in tables["target_records"]
        }

    def refusal(self, request):
        return None

    def write(self, request):
        """Create or update a record and return its (module, ID) key, or None if the ID to update is unknown."""
        store_key = request["table"], get_field_text(request["value"], "id")
        if request["kind"] == "create":
            store_key = request["table"], "/".join(map(str, pick(request, *POSITION)))
            self.store[store_key], self.rows[store_key] = {}, {
                "created_at": request["sent_at"]
            }
        elif store_key not in self.store:
            return None
        self.store[store_key] = self.store[store_key] | filter_writable_fields(
            self.tables, request["table"], enrich_payload(request)
        )
        return store_key

    def get(self, request):
        created_at_filter = parse_timestamp(request["date"], bare_date=True)
        return [
            store_key
            for store_key, record in self.store.items()
            if store_key[0] == request["table"]
            and request["nameOrId"]
            in (store_key[1], get_field_text(record, request["nameOrIdFieldName"]))
            and created_at_filter in (None, self.rows[store_key]["created_at"])
        ]


class TicketService(RecordService):
    """Record service that enforces the business rules for creating events, subscriptions and tickets."""

    def refusal(self, request):
        payload = filter_writable_fields(
            self.tables, request["table"], request["value"] or {}
        )
        event = self.store.get(
            ("cbManifestazioni", get_field_text(payload, "event_id") or None)
        )
        checks_by_operation = {
            "createManifestation": {
                "no_title": not get_field_text(payload, "title"),
                "bad_start_time": not parse_timestamp(
                    get_field_text(payload, "starts_at")
                ),
                "bad_seat_count": _count(payload, "seats_left") is None,
            },
            "createAbbonamento": {
                "no_title": not get_field_text(payload, "title"),
                "bad_entry_count": not _count(payload, "entries"),
                "bad_price": _count(payload, "price_cents") is None,
            },
            "createTitoli": {
                "unknown_event": event is None,
                "event_closed": get_field_text(event, "status")
                in ("cancelled", "closed", "sold out"),
                "sold_out": _count(event, "seats_left") == 0,
                "seat_taken": request["is_ticket"]
                and all(_seat_key(payload))
                and _seat_key(payload) in self._taken_seats(),
            },
        }
        return next(
            (
                reason
                for reason, failed in checks_by_operation.get(request["op"], {}).items()
                if failed
            ),
            None,
        )

    def write(self, request):
        store_key = super().write(request)
        if request["op"] not in ("create", "revise"):
            self.store[store_key].setdefault(
                "status", "issued" if request["is_ticket"] else "on sale"
            )
        if request["is_ticket"]:
            self.store[store_key]["barcode"] = "T1" + "0" * 16
            event = self.store[
                "cbManifestazioni", get_field_text(self.store[store_key], "event_id")
            ]
            if seats_left := _count(event, "seats_left"):
                event["seats_left"] = seats_left - 1
        return store_key

    def _taken_seats(self):
        tickets = (
            record
            for (module, _), record in self.store.items()
            if module == "cbElencoTitoli"
        )
        return (
            _seat_key(ticket)
            for ticket in tickets
            if get_field_text(ticket, "status") != "cancelled"
        )


def _count(record, name):
    return (
        int(get_field_text(record, name))
        if re.fullmatch("[0-9]{1,18}", get_field_text(record, name) or "")
        else None
    )


def _seat_key(ticket):
    return tuple(
        get_field_text(ticket, name) for name in ("event_id", "sector", "seat_no")
    )


def topic_dispatch(tables):
    return [pick(request, *POSITION, "kind") for request in read_requests(tables)]


def message_decode(tables):
    for request in read_requests(tables):
        field_count = None if request["value"] is None else len(request["value"])
        yield *pick(request, *POSITION), request["key"] is not None, *pick(
            request, *KEY_FIELDS
        ), field_count


def request_routing(tables):
    for request in _routed_requests(tables):
        yield pick(
            request,
            *POSITION,
            "kind",
            "table",
            "write_name",
            "op",
            "is_ticket",
            "userID",
        )


def module_alias(tables):
    for module_names, requests in group_by(
        _routed_requests(tables),
        lambda request: pick(request, "module", "table", "write_name"),
    ).items():
        get_count = sum(request["kind"] == "get" for request in requests)
        yield *module_names, get_count, len(requests) - get_count


def create_routing(tables):
    create_requests = (
        request for request in _routed_requests(tables) if request["kind"] == "create"
    )
    routes = group_by(
        create_requests, lambda request: pick(request, "module", "op", "is_ticket")
    )
    return [(*route, len(requests)) for route, requests in routes.items()]


def request_validation(tables):
    return [pick(request, *POSITION, "reason") for request in read_requests(tables)]


def owner_stamp(tables):
    for request in valid(tables, "create", "revise"):
        yield *pick(request, *POSITION), get_field_text(
            request["value"], "assigned_user_id"
        ), request["userID"]


def request_commands(tables):
    for request in valid(tables, "create", "revise"):
        yield *pick(request, *POSITION, "op", "write_name", "userID"), len(
            enrich_payload(request)
        ), _command(request)


def request_writes(tables):
    service = RecordService(tables)
    for request in valid(tables, "create", "revise"):
        service.write(request)
    return flatten_populated_fields(service.store)


def revise_replies(tables):
    service = RecordService(tables)
    for request in valid(tables, "revise"):
        previous_record = service.store.get(
            (request["table"], get_field_text(request["value"], "id"))
        )
        if store_key := service.write(request):
            for _, record_id, field_name, value in flatten_populated_fields(
                {store_key: service.store[store_key]}
            ):
                yield *pick(
                    request, *POSITION[1:]
                ), field_name, record_id, value, value != get_field_text(
                    previous_record, field_name
                )


def _lookups(tables, dated):
    service = RecordService(tables)
    for request in valid(tables, "get"):
        if bool(request["date"]) == dated:
            for row in map(service.rows.get, service.get(request)):
                match_detail = (
                    row["created_at"]
                    if dated
                    else row["record_id"] == request["nameOrId"]
                )
                yield *pick(request, *POSITION[1:]), row["record_id"], row[
                    "module_name"
                ], match_detail, row["record_json"]


def lookup_id_or_name(tables):
    return _lookups(tables, dated=False)


def lookup_id_or_name_at(tables):
    return _lookups(tables, dated=True)


def request_stream(tables):
    return _serve(tables, RecordService(tables))


def ticket_sales_stream(tables):
    for *message, out_key, reason, out_value in _serve(tables, TicketService(tables)):
        yield *message, reason, (
            None
            if reason
            else get_field_text(parse_json_object(out_value), "seats_left")
        ), out_key, out_value


def _serve(tables, service):
    for request in read_requests(tables):
        position = pick(request, *POSITION)
        reason = request["reason"] or service.refusal(request)
        store_keys = []
        if not reason:
            store_keys = (
                service.get(request)
                if request["kind"] == "get"
                else [service.write(request)]
            )
        if store_keys == [None]:
            reason, store_keys = "Unknown id", []
        if reason:
            yield *position, "error_topic", "", request["msg_key"], reason, _command(
                request
            ) or reason
        for store_key in store_keys:
            record = service.store[store_key] | {
                "id": service.rows[store_key].get("record_id", "fresh")
            }
            yield *position, "notify_topic", store_key[1], request[
                "msg_key"
            ], None, to_compact_json(record)
            if request["is_ticket"]:
                yield *position, "ticket_access_information", store_key[
                    1
                ], get_field_text(record, "barcode"), None, to_compact_json(record)


def _sessionize(requests, key, max_gap):
    for group in group_by(requests, key).values():
        sessions = []
        for request in group:
            if (
                not sessions
                or request["sent_at"] - sessions[-1][-1]["sent_at"] > max_gap
            ):
                sessions.append([])
            sessions[-1].append(request)
        yield from sessions


def request_session_stream(tables):
    requests = (request for request in read_requests(tables) if request["userID"])
    for session in _sessionize(
        requests, lambda request: request["userID"], timedelta(minutes=30)
    ):
        counts = (
            sum(request["kind"] == kind for request in session)
            for kind in ("get", "create", "revise")
        )
        yield *pick(session[0], "userID", "sent_at"), session[-1]["sent_at"], *counts


def resend_dedup_stream(tables):
    write_requests = (
        request for request in read_requests(tables) if request["kind"] != "get"
    )
    for duplicate_group in _sessionize(
        write_requests,
        lambda request: pick(request, "topic", "msg_key", "msg_value"),
        timedelta(seconds=60),
    ):
        yield *pick(
            duplicate_group[0], *POSITION, "sent_at", "msg_key", "msg_value"
        ), len(duplicate_group) - 1


def save_signed_match_stream(tables):
    parsed_requests = (
        request
        for request in read_requests(tables)
        if request["key"] is not None and request["value"] is not None
    )
    for matching_requests in group_by(
        parsed_requests, lambda request: pick(request, "msg_key", "msg_value")
    ).values():
        by_topic = group_by(matching_requests, lambda request: request["topic"])
        for save in by_topic["save_topic"]:
            for signed in by_topic["signed_topic"]:
                delay = signed["sent_at"] - save["sent_at"]
                if timedelta(0) <= delay <= timedelta(hours=1):
                    yield *pick(save, *POSITION[1:]), *pick(
                        signed, *POSITION[1:]
                    ), save["module"], to_millis(delay)


def remote_replies(tables, get_response_body):
    """Yield each request's reply messages and outgoing call details, given the service's response body for it."""
    for request in read_requests(tables):
        position = pick(request, *POSITION)
        key = request["msg_key"]
        if request["reason"]:
            yield *position, "error_topic", 1, key, None, request["reason"], *[
                None
            ] * 5, request["reason"]
            continue
        if is_get := request["kind"] == "get":
            escaped_value = request["nameOrId"].replace("'", "''")
            table, lookup_field = pick(request, "table", "nameOrIdFieldName")
            query = f"select * from {table} where (id = '{escaped_value}' or {lookup_field} = '{escaped_value}')"
            call_args = (
                None,
                None,
                (
                    f"{query} and createdtime = '{request['date']}';"
                    if request["date"]
                    else f"{query};"
                ),
            )
        else:
            call_args = request["write_name"], request["userID"], None
        call_details = (
            None,
            request["op"],
            get_field_text(request["key"], "sessionID"),
            *call_args,
        )
        body = parse_fields(get_response_body(request))
        result = body.get("result")
        if body.get("success") is not True or not isinstance(
            result, list if is_get else dict
        ):
            error_payload = (
                f"Error on: {request['module']}" if is_get else _command(request)
            )
            yield *position, "error_topic", 1, key, None, *call_details, error_payload
            continue
        if result == []:
            yield *position, "", 0, None, None, *call_details, None
        for reply_no, record in enumerate(result if is_get else [result], 1):
            yield *position, "notify_topic", reply_no, key, get_field_text(
                record, "id"
            ), *call_details, to_compact_json(record)
        if request["is_ticket"]:
            ticket = get_field_text(result, "barcode"), get_field_text(result, "id")
            yield *position, "ticket_access_information", 1, *ticket, *call_details, to_compact_json(
                result
            )
