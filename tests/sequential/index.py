"""Reference implementations of the document index jobs."""

from collections import Counter

from tests.sequential.values import (
    parse_json_object,
    sort_by,
    get_field_text,
    parse_fields,
    pick,
    stored_records,
    text,
)

DEFAULT_INDEX = "ticket_access_information"


def deep_merge(stored, patch):
    if not (isinstance(stored, dict) and isinstance(patch, dict)):
        return patch
    return stored | {
        name: deep_merge(stored.get(name), value) for name, value in patch.items()
    }


def flatten_document(document, prefix=""):
    for name, value in document.items():
        path = f"{prefix}/{name.replace('~', '~0').replace('/', '~1')}"
        if isinstance(value, dict) and value:
            yield from flatten_document(value, path)
        else:
            yield path, text(value)


def apply(tables, *operations):
    """Replay the given operation types and return the final documents and an ``(op_no, doc_key, applied)`` log."""
    documents = {
        pick(row, "index_name", "doc_id"): parse_fields(row["doc_json"])
        for row in tables["index_documents"]
    }
    log = []
    for operation in sort_by(tables["index_operations"], "op_no"):
        op_name = operation["op_name"]
        payload = parse_json_object(operation["doc_json"])
        if op_name not in operations or (op_name != "delete" and payload is None):
            continue
        doc_id = (
            get_field_text(payload, "id") or f"new:{operation['op_no']}"
            if op_name == "put"
            else operation["doc_id"]
        )
        doc_key = (
            DEFAULT_INDEX
            if operation["index_name"] is None
            else operation["index_name"]
        ), doc_id
        log.append(
            (operation["op_no"], doc_key, op_name == "put" or doc_key in documents)
        )
        if op_name == "put":
            documents[doc_key] = payload
        elif op_name == "delete":
            documents.pop(doc_key, None)
        elif doc_key in documents:
            documents[doc_key] = deep_merge(documents[doc_key], payload)
    return documents, log


def _flatten_documents(documents):
    return [
        (*doc_key, *leaf)
        for doc_key, document in documents.items()
        for leaf in flatten_document(document)
        if leaf[0] != "/id"
    ]


def index_put(tables):
    documents, log = apply(tables, "put")
    last_writers = {doc_key: op_no for op_no, doc_key, _ in log}
    return [(*row, last_writers.get(row[:2])) for row in _flatten_documents(documents)]


def index_patch(tables):
    documents, log = apply(tables, "patch")
    patch_counts = Counter(doc_key for _, doc_key, applied in log if applied)
    return [
        (*doc_key, *leaf, count)
        for doc_key, count in patch_counts.items()
        for leaf in flatten_document(documents[doc_key])
    ]


def index_delete(tables):
    return [
        (op_no, *doc_key, "deleted" if found else "not_found")
        for op_no, doc_key, found in apply(tables, "delete")[1]
    ]


def index_stream(tables):
    return _flatten_documents(apply(tables, "put", "patch", "delete")[0])


def ticket_index_reconcile(tables):
    tickets = {
        key[1]: record
        for key, record in stored_records(tables).items()
        if key[0] == "cbElencoTitoli"
    }
    documents = {
        key[1]: document
        for key, document in apply(tables)[0].items()
        if key[0] == DEFAULT_INDEX
    }
    for ticket_id in {*tickets, *documents}:
        if ticket_id not in tickets or ticket_id not in documents:
            yield ticket_id, "unindexed" if ticket_id in tickets else "orphan", None
            continue
        compared_fields = ("barcode", "event_id", "status")
        stale_fields = [
            name
            for name in compared_fields
            if get_field_text(tickets[ticket_id], name)
            != get_field_text(documents[ticket_id], name)
        ]
        yield ticket_id, "stale" if stale_fields else "equal", ",".join(
            stale_fields
        ) or None
