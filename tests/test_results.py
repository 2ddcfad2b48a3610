"""Compare each job's output with its brute-force reference model and its equivalent SQL query."""

import duckdb
import pytest

from syncline.jobs import BATCH_JOBS, STREAM_JOBS
from syncline.operators.timelines import MIN_SLICE_ROWS_SETTING
from syncline.result_sql import result_sql
from tests.sequential import get_reference_model
from tests.support import assert_result, assert_matches_reference, run_job

# These jobs have no single correct output, so each has dedicated tests.
OPEN_ENDED = {
    "call_refusal_model",
    "capture_lag_quantiles",
    "changed_records_estimate",
    "contact_link_model",
    "custom_creates",
    "remote_command_delivery",
    "search_field_profile",
}


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for table in sample.tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample.path}/{table}.parquet'"
            )
        yield connection


@pytest.fixture(scope="module")
def run_on_odd(spark, odd, side_by_side, tmp_path_factory):
    """Run a job on the edge-case tables, in a session where only a few rows make a key count as a hot key."""
    session = spark.newSession()
    results_dir = tmp_path_factory.mktemp("results")
    session.conf.set(MIN_SLICE_ROWS_SETTING, 2)
    return side_by_side(
        lambda job_name: run_job(session, job_name, odd, results_dir / job_name),
        "test_odd_tables",
    )


def test_every_exact_job_has_a_reference_model():
    assert {
        name for name in BATCH_JOBS | STREAM_JOBS if not get_reference_model(name)
    } == OPEN_ENDED


@pytest.mark.parametrize(
    "job_name", [name for name in BATCH_JOBS | STREAM_JOBS if name not in OPEN_ENDED]
)
def test_sample_tables(job_name, run_on_sample, sample):
    assert_matches_reference(job_name, run_on_sample(job_name), sample)


@pytest.mark.parametrize("job_name", sorted(result_sql()))
def test_result_sql(job_name, run_on_sample, database):
    result = run_on_sample(job_name)
    relation = database.sql(result_sql()[job_name])
    assert result.columns == relation.columns
    assert_result(job_name, result, relation.fetchall())


@pytest.mark.parametrize(
    "job_name", [name for name in BATCH_JOBS if name not in OPEN_ENDED]
)
def test_odd_tables(job_name, run_on_odd, odd):
    assert_matches_reference(job_name, run_on_odd(job_name), odd)
