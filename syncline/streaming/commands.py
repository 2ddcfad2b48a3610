"""Merge a stream of write commands into a persistent target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from syncline.catalog import Catalog
from syncline.defaults import PERIOD
from syncline.operators.commands import BY_ID_OPERATIONS, CREATE, filter_by_operation
from syncline.operators.records import explode_non_null_fields
from syncline.plans.records import BulkRun, merge_commands, open_target_table
from syncline.sources.standing_tables import RangePartitionedTable
from syncline.sources.tables import read_table, stream_table
from syncline.streaming.batches import start_foreach_batch
from syncline.workspace import new_scratch_path


def start_command_merge(
    commands: DataFrame,
    target: DataFrame,
    table: RangePartitionedTable,
    catalog: Catalog,
    out_dir: str,
    *,
    period: str | None = PERIOD,
) -> StreamingQuery:
    """Merge create, update, revise and delete commands into ``table``, which is initialized from ``target``.

    Batches must arrive in ``command_no`` order. Each rewrites only the partitions containing records it changes,
    and writes its outcomes under ``runs``. Unlike the other streams' tables, this one is plain
    Parquet that any tool can read, so it is best suited to large, infrequent batches.
    """
    table.open(target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_commands(
            BulkRun(batch, target, catalog, f"{out_dir}/runs/{batch_id}", table)
        )

    return start_foreach_batch(
        filter_by_operation(commands, CREATE, *BY_ID_OPERATIONS),
        merge,
        f"{out_dir}/checkpoint",
        period,
    )


def command_merge_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_dir: str | None = None,
    period: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new command files into the target in place, and return the target with one row per non-null field.

    The table is stored in ``target_dir``, which defaults to ``target_records`` under ``out_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    table = open_target_table(spark, target_dir or f"{out_dir}/target_records")
    commands = stream_table(spark, data_dir, "write_commands", files_per_batch)
    target = read_table(spark, data_dir, "target_records")
    catalog = Catalog.load(spark, data_dir)
    start_command_merge(
        commands, target, table, catalog, out_dir, period=period
    ).awaitTermination()
    return explode_non_null_fields(table.read())
