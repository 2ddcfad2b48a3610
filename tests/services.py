"""A made-up record service for the tests, which runs inside the tasks. Its error pages are made up too."""

import json
import os
from contextlib import contextmanager

BAD_GATEWAY_BODY = "<html>502 Bad Gateway</html>"
TRUNCATED_BODY = '{"success":true,"res'


def success_response(result):
    return json.dumps({"success": True, "result": result})


class RecordingService:
    """Notes every call that reaches it in a file."""

    def __init__(self, log_path):
        self._log_path = log_path
        log_path.touch()

    def client(self, unreachable=(), refused=(), answers=None, fatal=()):
        """The job settings for a client. ``answers`` gives bodies by command id, looked-up value, operation or ``*``.

        A list of bodies is served in turn. A ``fatal`` call is received, and then its task is killed.
        """
        log_path, answers = str(self._log_path), answers or {}

        @contextmanager
        def connect():
            with open(log_path, "ab", buffering=0) as log:

                def send(call):
                    if call.command_id in unreachable:
                        raise ConnectionError
                    log.write(f"{json.dumps(call._asdict())}\n".encode())
                    if call.command_id in fatal:
                        os._exit(1)
                    for name in (
                        call.command_id,
                        call.parameters.get("value"),
                        call.operation,
                        "*",
                    ):
                        if name in answers:
                            return (
                                answers[name].pop(0)
                                if isinstance(answers[name], list)
                                else answers[name]
                            )
                    if call.command_id in refused:
                        return json.dumps(
                            {"success": False, "error": {"code": "NO_RIGHTS"}}
                        )
                    if call.operation in ("query", "lookup"):
                        return json.dumps({"success": True, "result": []})
                    key = json.loads(call.parameters.get("element", "{}")).get(
                        call.parameters.get("searchOn")
                    )
                    return json.dumps({"success": True, "result": {"id": f"new:{key}"}})

                yield send

        return {"connect": connect, "pause_seconds": 0}

    def calls(self):
        return [json.loads(line) for line in self._log_path.read_text().splitlines()]

    def ids(self):
        return [call["command_id"] for call in self.calls()]

    def deleted(self):
        return [
            call["parameters"]["id"]
            for call in self.calls()
            if call["operation"] == "delete"
        ]
