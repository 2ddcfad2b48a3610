"""Generate small test tables in which nearly every row is an edge case.

All data is synthetic, including the names, session ids and deliberately malformed JSON. Values are
drawn from small pools to produce duplicate keys, tied timestamps and skew towards one hot key.
"""

import json
import random
from datetime import datetime, timedelta


def _module(name, prefix, other_fields, copied_fields=None, key_fields=None):
    return {
        "module_name": name,
        "id_prefix": prefix,
        "field_names": [
            "id",
            *(copied_fields or ()),
            *other_fields,
            "assigned_user_id",
        ],
        "copied_fields": copied_fields,
        "key_fields": key_fields,
    }


MODULE_SETTINGS = [
    _module(
        "Contacts",
        "12",
        ["mobile", "cf_1163"],
        "firstname lastname phone email birthday".split(),
        ["cf_1163"],
    ),
    _module(
        "Accounts",
        "11",
        ["cf_1145"],
        "accountname website phone email1 email2 fax".split(),
        ["cf_1145"],
    ),
    _module(
        "Leads", "10", [], ["lead_no", "email", "it's.a/name"], ["lead_no", "email"]
    ),
    _module("Cases", "120", ["title", "status", "priority", "case_ref"]),
    _module("Campaigns", "1", ["title"], key_fields=[]),
    _module(
        "cbManifestazioni",
        "45",
        ["title", "starts_at", "seats_left", "status", "element_type"],
    ),
    _module(
        "cbAbbonamenti",
        "46",
        ["title", "price_cents", "entries", "status", "element_type"],
    ),
    _module(
        "cbElencoTitoli",
        "47",
        [
            "barcode",
            "event_id",
            "holder",
            "sector",
            "seat_no",
            "status",
            "element_type",
        ],
    ),
]

_MODULES = {row["module_name"]: row for row in MODULE_SETTINGS}
_PLAIN_VALUES = ["a", "b", "c", "d", "e", "f"]
_EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " a",
        "A",
        "null",
        "é",
        "e\u0301",
        "😀",
        'q"\\',
        "two\nlines",
        "100%",
        "12x1001",
        "47x1001",
    ),
    *(
        "}}",
        '\\"}{',
        1,
        "1",
        True,
        "true",
        -2.5,
        [],
        {},
        [1, {"k": None}],
        {"z": 1, "y": [2]},
    ),
    *(
        "O'Neil",
        "x@mail😀.example",
        "X@Mail1.example ",
        "x@mail1.example",
        "+999 400 1000000",
        "9994001000000",
    ),
]
_EDGE_CASE_IDS = [
    *("", "12", "x5", "12x", "12X3", " 12x1", "012x1", "1x2x3", "99x1"),
    *("12x٣", "12x007", "12x" + "9" * 19, '12x"\\'),
]

# Values that match or narrowly miss the default record query.
_QUERIED_FIELDS = [
    *({"lastname": name} for name in ("O'Neil", "O'", "o'Neil")),
    *(
        {"email": address}
        for address in ("x@mail😀.example", "x@mail12.example", "x@mail1-example")
    ),
    {"phone": "+999 400 1000000"},
]

# The capture start time, the first scan cutoff, a time in New York's DST gap, and the Unix epoch.
_TIMESTAMPS = [
    *[datetime(2020, 1, 27)] * 2,
    datetime(2020, 1, 30),
    datetime(2019, 3, 10, 2, 30),
    datetime(1970, 1, 1),
]

# Offsets in seconds at or just past the gap and window boundaries of the streaming jobs.
_TIME_STEPS_SECONDS = (
    0,
    0,
    1e-6,
    1,
    60,
    60.000001,
    1800,
    1800.000001,
    3600,
    3600.000001,
)


class EdgeCaseTableGenerator:
    def __init__(self, seed, size=150):
        self._random = random.Random(seed)
        self._size = size

    def build(self):
        return {
            "module_settings": MODULE_SETTINGS,
            "source_changes": self._rows("seq", self._journal_row),
            "sync_responses": self._rows("sync_no", self._poll),
            "change_messages": self._log(self._change),
            "request_messages": self._log(self._request),
            "target_records": self._target(),
            "write_commands": self._rows("command_no", self._command),
            "service_calls": self._rows("call_no", self._call),
            "index_documents": self._documents(),
            "index_operations": self._rows("op_no", self._index_operation),
            "activity_files": [
                self._activity_file(number) for number in range(self._size // 2)
            ],
            "outbox_messages": self._rows("message_no", self._outbox_message),
            "sync_polls": self._rows("sync_no", self._named_poll),
            "describe_responses": self._rows("describe_no", self._description),
        }

    def _any(self, *options):
        return self._random.choice(options)

    def _mostly(self, default, *alternatives, share=0.8):
        return default if self._random.random() < share else self._any(*alternatives)

    def _rows(self, sequence_column, row_factory):
        numbers = self._random.sample(range(-(10**17), 10**18), self._size)
        return [{sequence_column: number} | row_factory() for number in numbers]

    def _time(self):
        return self._any(*_TIMESTAMPS) + timedelta(
            seconds=self._any(-1, 1) * self._any(*_TIME_STEPS_SECONDS)
        )

    def _time_text(self):
        out_of_range = "2020-02-30 00:00:00", "2020-01-27 24:00:00", "0000-01-01"
        malformed = "2020-01-27", "2020-01-27T00:00:00", "2020-01-27 00:00:00\n", 5
        return self._mostly(
            self._time().strftime("%Y-%m-%d %H:%M:%S"), *out_of_range, *malformed
        )

    def _json(self, value):
        encoded = json.dumps(
            value, ensure_ascii=self._any(True, False), indent=self._any(None, None, 1)
        )
        malformed = (
            *(
                None,
                "",
                "null",
                "[]",
                '"text"',
                "<html>",
                "{'id':'12x1'}",
                '{"id":"12x1","id":"12x2"}',
                '{"id":NaN}',
            ),
            *(
                encoded[:-1],
                encoded + " x",
                encoded + encoded,
                encoded + "]",
                encoded + ",1",
                f"[{encoded}]",
            ),
        )
        return self._mostly(
            self._mostly(encoded, f" \r\n{encoded}\t"), *malformed, share=0.87
        )

    def _module(self):
        return self._any(
            "Contacts",
            "Contacts",
            "Contacts",
            "Accounts",
            "Leads",
            self._any(*_MODULES),
        )

    def _id(self, module, base=0):
        number = base + self._any(1, self._random.randrange(12))
        return self._mostly(
            f"{_MODULES[module]['id_prefix']}x{number}", *_EDGE_CASE_IDS, share=0.9
        )

    def _fields(self, module, **overrides):
        names = [*_MODULES[module]["field_names"][1:], "extra", "", "Phone", "ID"]
        sampled = [name for name in names if self._random.random() < 0.6]
        record = {
            name: self._mostly(self._any(*_PLAIN_VALUES), *_EDGE_CASE_VALUES, share=0.6)
            for name in sampled
        }
        return record | self._any({}, {"assigned_user_id": "19x1"}) | overrides

    def _source_record(self, module, record_id):
        metadata = {
            "id": self._mostly(record_id, None, 7, share=0.95),
            "modifiedtime": self._time_text(),
        }
        return self._any(
            self._fields(module, **metadata),
            metadata | self._any({}, {"phone": None}, {"extra": 1}),
        )

    def _journal_row(self):
        module = self._module()
        is_deleted = self._mostly(False, True)
        record_id = self._id(module)
        record = self._json(self._source_record(module, record_id))
        payload = self._mostly(None, record) if is_deleted else record
        return {
            "record_id": record_id,
            "modified_at": self._time(),
            "is_deleted": is_deleted,
            "record_json": payload,
        }

    def _response(self, result):
        details = {
            "code": self._any("A", "B", "é", 5, None),
            "message": self._any("no", None, [1]),
        }
        error = self._any(details, details, "no", 3, None)
        body = {
            "success": self._mostly(self._mostly(True, False), "true", 1, None),
            "result": result,
            "error": error,
        }
        return self._json(
            {
                name: value
                for name, value in body.items()
                if self._random.random() < 0.95
            }
        )

    def _poll(self):
        modules = [self._module() for _ in range(self._random.randrange(5))]
        updated = [
            self._mostly(
                self._source_record(name, self._id(name)), None, "12x1", [], {}
            )
            for name in modules
        ]
        deleted = [
            self._mostly(self._id(name), None, 12, {"id": "12x1"})
            for name in modules[1:]
        ]
        changes = {
            "updated": self._mostly(updated, None, {}, "[]"),
            "deleted": self._mostly(deleted, None, "12x1"),
        }
        body = self._response(self._mostly(changes, None, [], "text"))
        return {"polled_at": self._time(), "since_text": "0", "response_body": body}

    def _named_poll(self):
        since = self._mostly(
            f"{(self._time() - _TIMESTAMPS[-1]).total_seconds():.0f}",
            "",
            "007",
            " 1",
            "1e3",
            "9" * 19,
        )
        return self._poll() | {
            "poller": self._any("default", "default", "Default", ""),
            "since_text": since,
        }

    def _description(self):
        def make_descriptor(name, prefix):
            fields = [
                {"name": "phone"},
                {"name": self._mostly("email", "", None, 5, "phone", "é", "a,b")},
                3,
            ]
            return {
                "name": self._mostly(name, "", None, 1, " Contacts", share=0.9),
                "idPrefix": self._mostly(prefix, "", None, 12, "12", "012", share=0.9),
                "fields": self._mostly(
                    fields, [{"name": "email,phone"}], [], None, {"name": "phone"}
                ),
            }

        descriptors = {
            "Contacts": make_descriptor("Contacts", "12"),
            "other": make_descriptor("Accounts", "11"),
            "junk": [1],
        }
        body = self._response(
            self._mostly(
                descriptors,
                {},
                {"new": make_descriptor("Contacts", "7")},
                None,
                [descriptors],
            )
        )
        poller = self._any("default", "default", "Default", "")
        return {
            "poller": poller,
            "asked_at": self._time(),
            "asked_modules": "Contacts",
            "response_body": body,
        }

    def _log(self, message_factory):
        offsets, rows = {}, []
        for _ in range(3 * self._size):
            topic, key, value = message_factory()
            if rows and self._random.random() < 0.3:
                duplicate = self._any(*rows[:12], *rows[-3:])
                topic = self._any(
                    duplicate["topic"], duplicate["topic"].replace("save", "signed")
                )
                key = duplicate["msg_key"]
                value = duplicate["msg_value"]
            partition = self._any(0, 0, 1, 2)
            offset = offsets[topic, partition] = offsets.get(
                (topic, partition), -3
            ) + self._mostly(1, 2, 63, 3 * 10**9)
            metadata = {
                "topic": topic,
                "partition_no": partition,
                "offset_no": offset,
                "sent_at": self._time(),
            }
            rows += [metadata | {"msg_key": key, "msg_value": value}] * self._mostly(
                1, 2, 3
            )
        self._random.shuffle(rows)
        return rows

    def _change(self):
        module = self._mostly(self._module(), "Cases")
        operation = self._mostly("update", "delete")
        key = {
            "module": self._mostly(
                module, None, "", "contacts", ["Contacts"], share=0.95
            ),
            "operation": self._mostly(
                operation, "UPDATE", "create", None, 1, "delete", share=0.9
            ),
        }
        value = (
            self._id(module)
            if operation == "delete"
            else self._source_record(module, self._id(module))
        )
        return (
            self._mostly("first_topic", "simple_topic", "other", share=0.95),
            self._json(key),
            self._json(value),
        )

    def _request_key(self):
        module = self._any(
            "Contacts", "orderTickets", "orderAbbonamenti", self._any(*_MODULES)
        )
        table = module if module in _MODULES else "cbElencoTitoli"
        key = {
            "username": "someone",
            "module": self._mostly(module, None, "", " ", "Invoices", share=0.93),
            "userID": self._mostly(self._any("19x5", "19x5", "19x6"), None, "", 19),
            "sessionID": self._any("made-up-session", "", None),
            "nameOrId": self._mostly(
                self._any(self._id(table, 1000), *_PLAIN_VALUES[:3]), *_EDGE_CASE_VALUES
            ),
            "nameOrIdFieldName": self._mostly(
                self._any(*_MODULES[table]["field_names"][:4]), None, "", "extra"
            ),
            "date": self._any(None, "", self._time_text(), "2020-01-27"),
        }
        return table, self._json(key)

    def _request(self):
        table, key = self._request_key()
        topic = self._any(
            *["get_topic", "update_topic"] * 2, "save_topic", "signed_topic", "stray"
        )
        return (
            topic,
            key,
            self._json(
                self._fields(
                    table, id=self._mostly(self._id(table, 1000), None, share=0.95)
                )
            ),
        )

    def _target(self):
        records = [
            ("Contacts", 2000 + n, fields | {"assigned_user_id": "19x1"})
            for n, fields in enumerate(_QUERIED_FIELDS)
        ]
        for module, settings in _MODULES.items():
            key_field = (settings["key_fields"] or [])[:1]
            for number in range(1000, 1030 if key_field else 1008):
                previous_id = f"{settings['id_prefix']}x{number - 1}"
                key_value = self._any(
                    self._id(module), self._id(module, 1000), previous_id, None
                )
                fields = self._mostly(self._fields(module), {}) | dict.fromkeys(
                    key_field, key_value
                )
                records.append((module, number, fields))
        return [
            {
                "record_no": record_no,
                "record_id": f"{_MODULES[module]['id_prefix']}x{number}",
                "module_name": module,
                "created_at": self._any(_TIMESTAMPS[0], self._time()),
                "record_json": self._json(fields) or "",
            }
            for record_no, (module, number, fields) in zip(
                self._random.sample(range(-5, 1000), len(records)), records
            )
        ]

    def _command(self):
        module = self._module()
        operation = self._any(
            "create",
            "upsert",
            "upsert",
            "upsert",
            "update",
            "revise",
            "revise",
            "delete",
        )
        return {
            "user_id": self._any("19x2", None),
            "op_name": self._mostly(operation, None, "", "CREATE", share=0.95),
            "element_type": self._mostly(module, None, "contacts", share=0.95),
            "element_json": self._json(self._fields(module, id=self._id(module, 1000))),
            "search_on": self._mostly(
                self._any(*_MODULES[module]["field_names"][1:4]),
                None,
                "id",
                "extra",
                share=0.9,
            ),
            "record_id": self._mostly(self._id(module, 1003), None),
        }

    def _call(self):
        table, key = self._request_key()
        records = [
            self._mostly(self._fields(table, id=self._id(table)), None, 1, share=0.9)
            for _ in range(3)
        ]
        topic = self._any("get_topic", "save_topic", "signed_topic", "update_topic")
        result = (
            records[: self._any(0, 1, 3)]
            if self._mostly(topic, "get_topic", "") == "get_topic"
            else records[0]
        )
        return {
            "called_at": self._time(),
            "topic": topic,
            "request_key": key or "",
            "command_json": self._json(
                {"elementType": table, "element": json.dumps(self._fields(table))}
            ),
            "response_body": self._response(result),
            "elapsed_ms": self._any(None, 0, 17, 2**31 - 1),
        }

    def _document(self, depth=0):
        names = self._random.sample(
            ["a", "A", "ab", "a/b", "~0", "", 'é"'], self._random.randrange(4)
        )
        nested = [name for name in names if depth < 5 and self._random.random() < 0.6]
        return {
            name: (
                self._document(depth + 1)
                if name in nested
                else self._any(*_EDGE_CASE_VALUES)
            )
            for name in names
        }

    def _documents(self):
        def make_doc_json(doc_id):
            return (
                self._json(
                    self._document() | self._any({}, {"barcode": "a"}) | {"id": doc_id}
                )
                or ""
            )

        return [
            {
                "doc_id": f"47x{number}",
                "index_name": index,
                "doc_json": make_doc_json(f"47x{number}"),
            }
            for index in ("ticket_access_information", "ticket_archive")
            for number in range(1001, 1010)
        ]

    def _index_operation(self):
        operation = self._any(
            "put",
            "patch",
            "patch",
            "patch",
            "patch",
            self._any("delete", "put", "PUT", None),
        )
        id_field = (
            {"id": self._mostly(self._id("cbElencoTitoli", 1000), None, "", 47)}
            if operation == "put"
            else {}
        )
        return {
            "op_name": operation,
            "index_name": self._mostly(
                self._any(None, "ticket_access_information"), "ticket_archive", ""
            ),
            "doc_id": self._mostly(self._id("cbElencoTitoli", 1000), None, share=0.95),
            "doc_json": self._json(self._document() | id_field),
        }

    def _activity_file(self, number):
        metrics = (
            "SmsInActivity",
            "SmsOutActivity",
            "CallInActivity",
            "CallOutActivity",
            "InternetTrafficActivity",
        )
        edge_case_numbers = 3, 0.5, "1.", ".5", "-1", "1e3", "7\n", "n/a", None, True
        content = {name: self._mostly("1.25", *edge_case_numbers) for name in metrics}
        content |= {
            "SquareId": self._mostly(self._any("Q1", "Q2"), "", None, 7, " Q1", [], {}),
            "TimeInterval": self._mostly(
                self._any("1580083199999", 1580083200000), "0", "9" * 14, None
            ),
            "user": self._mostly(
                {"firstName": self._any(*_EDGE_CASE_VALUES), "LastName": "b"},
                None,
                {},
                "name",
                [],
            ),
            self._any("CountryCode", "countrycode", "extra"): self._any(
                *_EDGE_CASE_VALUES
            ),
        }
        name = self._any("activity", "with space", "100%+", "a=b") + f"-{number}.json"
        text = self._mostly(self._json(content) or "", "", share=0.95)
        return {"file_name": name, "arrived_at": self._time(), "file_text": text}

    def _outbox_message(self):
        unsafe_folder_names = (
            " ",
            "a/b",
            "é",
            "_hidden",
            "__HIVE_DEFAULT_PARTITION__",
            "t" * 300,
        )
        return {
            "topic": self._any(None, "", "007", "7", "null", *unsafe_folder_names),
            "msg_key": self._any(None, "", "k", "null"),
            "msg_value": self._any(None, "", "two\r\nlines"),
        }
