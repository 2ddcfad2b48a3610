"""Storage and cleanup of intermediate job results.

Intermediate tables are written to the shared directory configured in ``spark.checkpoint.dir``, so
they survive executor loss.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from syncline.sources.folders import ScratchFolder

_cleanup_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="syncline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "run") -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch() -> Iterator[None]:
    """Open a scope that cleans up the data from its ``stage`` and ``cache`` calls on exit.

    Use as a context manager or decorator. Results must be written before the scope exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_scope.reset, _cleanup_scope.set(stack))
        yield


def _register_cleanup(callback: Callable[[], object]) -> None:
    stack = _cleanup_scope.get()
    if stack is not None:
        stack.callback(callback)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    This truncates the lineage, enables column pruning in later passes, and gives the optimizer accurate
    size statistics, so it only broadcasts tables that are actually small.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, new_scratch_path(spark, "stage"))
    _register_cleanup(folder.remove)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage_with_counts(rows: DataFrame, *metrics: Column) -> tuple:
    """Stage ``rows`` and return ``(staged_df, row_count, *metric_values)``, collecting metrics during the write."""
    observation, metrics = Observation(), {
        f"total_{i}": metric for i, metric in enumerate([count("*"), *metrics])
    }
    staged_df = stage(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, *map(observation.get.get, metrics)


def staged_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and then clean up its intermediate tables."""

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as inner_scope:
            token = _cleanup_scope.set(inner_scope)
            try:
                result_df = build(*args, **kwargs)
            finally:
                _cleanup_scope.reset(token)
            return stage(result_df)

    return wrapper


def cache(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` on the executors for reuse across writes. Lost blocks are recomputed."""
    rows.persist()
    _register_cleanup(rows.unpersist)
    return rows


def write_concurrently(*writes: Callable[[], object]) -> list:
    """Run independent writes concurrently, since a single small write leaves most cores idle."""
    thread_targets = [
        inheritable_thread_target(SparkSession.active())(write) for write in writes
    ]
    with ThreadPoolExecutor(len(writes)) as pool:
        return [
            future.result()
            for future in [
                pool.submit(copy_context().run, write) for write in thread_targets
            ]
        ]
