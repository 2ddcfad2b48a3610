"""Find root nodes and connected components in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from syncline.operators.joins import salted_join, skew_join
from syncline.workspace import stage, staged_result


@staged_result
def follow_parents(links: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping over ``(node, parent)`` links, one per node.

    Returns ``(node, root, depth)``; ``root`` and ``depth`` are null for nodes that are in or lead into a cycle.
    Each iteration doubles the distance covered. If an iteration resolves no nodes, only cycles remain.
    """
    paths = stage(
        links.select(
            "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
        )
    )
    paths = paths.withColumn("is_settled", lit(False))
    prev_unresolved = None
    num_unresolved = paths.count()
    while num_unresolved not in (0, prev_unresolved):
        next_hops = paths.select(
            col("node").alias("root"),
            struct("root", "depth", "is_settled").alias("onward"),
        )
        extended = salted_join(
            paths.filter(~col("is_settled")), next_hops, ["root"], spread_by="node"
        ).select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
            coalesce("onward.is_settled", lit(True)).alias("is_settled"),
        )
        paths = stage(paths.filter("is_settled").unionByName(extended))
        prev_unresolved = num_unresolved
        num_unresolved = paths.filter(~col("is_settled")).count()
    return paths.select(
        "node",
        *(when(col("is_settled"), col(name)).alias(name) for name in ("root", "depth"))
    )


@staged_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges, labelling each component by its smallest node.

    The smallest node itself has no row. Uses the alternating large-star and small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    links = stage(
        edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
    )
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)))
    return links.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(links, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_join(links, min_neighbours, ["high"])
        .select(relinked_node.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
