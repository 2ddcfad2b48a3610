"""SparkSession setup with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect job results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use AQE to split skewed joins and size tasks at runtime. Compressed JSON has a high CPU cost per byte.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # JSON expands on read, so base broadcast decisions on the estimated uncompressed size.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Allow page skipping in streaming tables for lookups of up to 32,768 keys, instead of 1,280.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
    # A file stream would otherwise start one listing task per new file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Every micro-batch rebuilds the same plans, so reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid the per-plan overhead of collecting debugging details.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("syncline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
