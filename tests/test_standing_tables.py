"""Tests for bulk jobs that update a persistent table in place."""

import json
from pathlib import Path
from unittest import mock

import pytest

from syncline.plans.records import open_target_table
from syncline.sources import standing_tables
from syncline.sources.standing_tables import ROWS_PER_PARTITION_SETTING
from tests.rows import make_command, make_record
from tests.support import read_output, run_job, write_dataset, write_rows

RECORD_JOBS = [
    "record_create",
    "record_update",
    "record_revise",
    "record_upsert",
    "record_delete",
    "command_log_merge",
]


@pytest.fixture
def table(tmp_path, configure):
    configure(ROWS_PER_PARTITION_SETTING, 10)
    return str(tmp_path / "table")


def files_by_partition(table_path):
    return {
        partition.name: {file.name for file in partition.glob("*.parquet")}
        for partition in Path(table_path).glob("part=*")
    }


def make_contacts(count):
    return [make_record(f"12x{i}", phone=str(i)) for i in range(count)]


def test_unchanged_partitions_are_not_rewritten(spark, dataset, tmp_path, table):
    run_job(
        spark,
        "record_create",
        dataset(target_records=make_contacts(100)),
        tmp_path / "first",
        target_dir=table,
    )
    files_before = files_by_partition(table)
    upserts = [
        make_command(i, "upsert", search_on="phone", phone=str(i), email="a")
        for i in (42, 420)
    ]
    data = write_dataset(tmp_path / "next", write_commands=upserts)
    run_job(spark, "record_upsert", data, tmp_path / "second", target_dir=table)

    files_after = files_by_partition(table)
    assert (
        len(files_before) == 10
        and sum(
            files_after[partition] != files for partition, files in files_before.items()
        )
        == 1
    )
    records_by_id = {
        row["record_id"]: json.loads(row["record_json"]) for row in read_output(table)
    }
    assert len(records_by_id) == 101 and records_by_id["12x42"] == {
        "phone": "42",
        "email": "a",
    }


def test_next_job_completes_interrupted_run(spark, dataset, tmp_path, table):
    def fail_on_partition_truncate(
        df, path, *partition_by, original_write=standing_tables.write_table
    ):
        if "part=" in path:
            raise OSError("a crash made up for the test")
        return original_write(df, path, *partition_by)

    deletes = [make_command(i, "delete", record_id=f"12x{i}") for i in range(1, 29)]
    data = dataset(target_records=make_contacts(40), write_commands=deletes)
    with mock.patch.object(
        standing_tables, "write_table", fail_on_partition_truncate
    ), pytest.raises(OSError):
        run_job(spark, "command_log_merge", data, tmp_path / "first", target_dir=table)
    run_job(spark, "record_revise", data, tmp_path / "second", target_dir=table)
    assert sorted(
        row.record_no for row in open_target_table(spark, table).read().collect()
    ) == [0, *range(29, 40)]


def test_rejects_non_table_target_and_output_reuse_with_different_input(
    spark, dataset, out, table
):
    data = dataset(
        target_records=make_contacts(2),
        write_commands=[make_command(1, "revise", id="12x1", phone="a")],
    )
    with pytest.raises(ValueError, match="something other than a standing table"):
        run_job(
            spark,
            "record_revise",
            data,
            out,
            target_dir=f"{data.path}/target_records.parquet",
        )
    run_job(spark, "record_revise", data, out, target_dir=table)
    write_rows(
        data.path, "write_commands", [make_command(2, "revise", id="12x1", phone="b")]
    )
    with pytest.raises(ValueError, match="a run with other input"):
        run_job(spark, "record_revise", data, out, target_dir=table)
