"""Helpers for writing test tables and comparing results."""

import inspect
import re
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from syncline.jobs import JOBS
from syncline.sources.tables import SCHEMAS
from tests.odd_tables import MODULE_SETTINGS
from tests.sequential import get_reference_model
from tests.sequential.values import INVALID_JSON, to_compact_json, parse

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Per job, the JSON column to normalize and the generated column to exclude when comparing results.
_JSON_COLUMNS = {
    "command_build": "command_json",
    "failed_write_redrive": "out_value",
    "json_export": "record",
    "remote_replication": "element_json",
    "remote_request_stream": "out_value",
    "replica_commands": "element_json",
    "reply_routing": "reply_json",
    "request_commands": "command_json",
    "request_stream": "out_value",
    "source_poll_stream": "msg_value",
    "sync_export": "payload",
    "sync_publish": "msg_value",
    "ticket_fanout": "out_value",
    "ticket_sales_stream": "out_value",
}
_GENERATED_COLUMNS = {
    "record_create": "record_id",
    "topic_publish": "partition_no",
    "topic_append_stream": "sent_at",
}


class Dataset(NamedTuple):
    path: str
    tables: dict


class Result(NamedTuple):
    columns: list
    rows: list
    out_dir: str | None = None

    @classmethod
    def of(cls, df, out_dir=None):
        return cls(df.columns, df.collect(), out_dir)


def run_job(spark, job_name, dataset, out_dir, **settings):
    job = JOBS[job_name]
    if "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = str(out_dir)
    return Result.of(job(spark, dataset.path, **settings), str(out_dir))


def simulate_crash_before_commit(out_dir):
    """Delete each stream's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(Path(out_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for name in str(last_batch_id), f".{last_batch_id}.crc":
            (commit_dir / name).unlink(missing_ok=True)


def write_rows(folder, table, rows):
    """Append rows, given as dicts or tuples, to a table as one Parquet file."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        path / f"part-{len(list(path.iterdir())):04}.parquet",
    )


def write_dataset(folder, **tables):
    """Write all input tables and return the dataset. Omitted tables are empty, except for the module settings."""
    for table in SCHEMAS:
        write_rows(
            folder,
            table,
            tables.get(table, MODULE_SETTINGS if table == "module_settings" else []),
        )
    return read_dataset(folder)


def read_dataset(folder):
    return Dataset(
        str(folder),
        {
            table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
            for table in SCHEMAS
        },
    )


def read_output(*path):
    """Read a Parquet output directory as a list of dicts."""
    return pq.read_table(Path(*path)).to_pylist()


def collect_row_counts(df):
    return Counter(tuple(row) for row in df.collect())


def assert_result(job_name, result, expected):
    """Assert that a job's result matches the expected rows, ignoring order."""
    columns = [
        name for name in result.columns if name != _GENERATED_COLUMNS.get(job_name)
    ]

    def normalize_row(values):
        normalizers = (
            _normalize_json if name == _JSON_COLUMNS.get(job_name) else _round_float
            for name in columns
        )
        return tuple(
            normalize(value)
            for normalize, value in zip(normalizers, values, strict=True)
        )

    actual = Counter(
        normalize_row([row[name] for name in columns]) for row in result.rows
    )
    expected = Counter(map(normalize_row, expected))
    surplus = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert not (
        surplus or missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_reference(job_name, result, dataset):
    """Assert that a job's result matches its brute-force reference model's output, which must not be empty."""
    expected = list(get_reference_model(job_name)(dataset.tables))
    assert expected, "the input does not exercise the job"
    assert_result(job_name, result, expected)


def _round_float(value):
    if isinstance(value, str):
        return _mask_issued_barcodes(value)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def _normalize_json(raw):
    value = parse(raw)
    if value is INVALID_JSON:
        return raw
    if isinstance(value, dict) and "elementType" in value:
        value["element"] = _normalize_json(value.get("element"))
    return re.sub(
        r'"id":"[0-9]+x1[0-9]{15}"',
        '"id":"fresh"',
        _mask_issued_barcodes(to_compact_json(value)),
    )


def _mask_issued_barcodes(text):
    return re.sub(r"\bT1[0-9]{16}\b", "issued", text)
