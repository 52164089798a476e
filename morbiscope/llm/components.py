"""Connected components by alternating large-star and small-star (Kiveris et al. 2014).

Every edge points from a `node` to a smaller `parent`. Both steps preserve connectivity without increasing the edge
count, and each component converges to a star around its smallest node in a polylogarithmic number of rounds.
Neighbourhoods are only aggregated or joined on salted keys, so a high-degree node does not skew a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.llm.groups import with_group_aggregates
from morbiscope.operators.skew import join_lookup
from morbiscope.sources.workspace import materialize


def connected_components(
    edges: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. The smallest node itself is omitted.

    `edges` has `source` and `target` columns of any orderable type. Edge direction, duplicates, self-loops and edges
    with a null endpoint are ignored. Each round is materialized to `checkpoint_dir` (the shared workspace by
    default), so losing an executor costs only one retry.
    """
    endpoints = F.greatest("source", "target").alias("node"), F.least(
        "source", "target"
    ).alias("parent")
    forest = materialize(
        edges.filter("source != target").select(*endpoints).distinct(), checkpoint_dir
    )
    while not _is_star_forest(forest):
        forest = materialize(_small_star(_large_star(forest)), checkpoint_dir)
    return forest.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = join_lookup(edges, min_parents, "parent", "left", spread_by=["node"])
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_parent = with_group_aggregates(
        edges, "node", "parent", lowest=(F.min, "parent")
    )
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("degree")
    )
    return nodes.filter("has_parent AND degree > 1").isEmpty()
