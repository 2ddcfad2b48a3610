import functools
import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack

import pytest

from syncline.operators.timelines import MIN_SLICE_ROWS_SETTING
from syncline.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.services import RecordingService
from tests.support import read_dataset, run_job, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.log.level": "OFF",
        # Some tests aggregate recent stage metrics. Above this limit, Spark evicts skipped stages immediately.
        "spark.ui.retainedStages": "1000000",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone, so test with one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override a Spark config value for the duration of one test."""
    with ExitStack() as stack:

        def set_conf(key, value):
            previous = spark.conf.get(key, None)
            stack.callback(
                lambda: (
                    spark.conf.unset(key)
                    if previous is None
                    else spark.conf.set(key, previous)
                )
            )
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def tiny_slices(configure):
    """Lower the minimum slice size so that a key with only a few rows is treated as a hot key."""
    configure(MIN_SLICE_ROWS_SETTING, 2)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    return read_dataset(os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).build()
    )


@pytest.fixture(scope="session")
def side_by_side(request):
    """Memoize a function by job name. The first call runs it concurrently for all cases of the given test.

    Query planning dominates the runtime on small tables, so running several jobs at once is much faster.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:

        def memoize(func, test_name):
            submit_once = functools.cache(functools.partial(pool.submit, func))
            cases = [
                item for item in request.session.items if item.originalname == test_name
            ]

            def get_result(job_name):
                wait([submit_once(case.callspec.params["job_name"]) for case in cases])
                return submit_once(job_name).result()

            return get_result

        yield memoize


@pytest.fixture(scope="session")
def run_on_sample(spark, sample, side_by_side, tmp_path_factory):
    """Run a job on the sample tables once per session; later calls reuse the cached result and outputs."""
    out_dir = tmp_path_factory.mktemp("sample")
    return side_by_side(
        lambda job_name: run_job(spark, job_name, sample, out_dir / job_name),
        "test_sample_tables",
    )


@pytest.fixture
def dataset(tmp_path):
    """Write the given tables to this test's input directory. Omitted tables are written empty."""
    return functools.partial(write_dataset, tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def service(tmp_path):
    return RecordingService(tmp_path / "received")
