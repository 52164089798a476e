"""Transitive closure algorithms over an edge table with columns `source` and `target`.

The number of iterations grows logarithmically with chain length. Each iteration is materialized to shared
storage, so losing an executor requires recomputing at most that iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morbiscope.operators.skew import join_lookup
from morbiscope.sources.workspace import materialize, scratch_folder


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a directed path, with the minimum `steps`. Cycles are allowed.

    Each iteration doubles the depth covered: a new shortest path of up to 2d steps is a path of exactly d steps
    followed by one of at most d.
    """
    unique_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    with scratch_folder(edges.sparkSession, "paths") as scratch:
        paths, depth = (
            materialize(unique_edges.withColumn("steps", F.lit(1)), scratch),
            1,
        )
        while not (frontier := paths.filter(F.col("steps") == depth)).isEmpty():
            prefixes = frontier.select("source", F.col("target").alias("via"))
            suffixes = paths.select(
                F.col("source").alias("via"),
                "target",
                (F.col("steps") + depth).alias("steps"),
            )
            extended = (
                join_lookup(prefixes, suffixes, "via")
                .drop("via")
                .filter("source != target")
            )
            shortest = (
                paths.unionByName(extended)
                .groupBy("source", "target")
                .agg(F.min("steps").alias("steps"))
            )
            paths, depth = materialize(shortest, scratch), 2 * depth
        return materialize(paths)


def propagate_labels(edges: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Return each `node` that has or can reach a `label` in `seed_labels`, with all such `labels`. Cycles are allowed.

    Labels propagate from target to source until convergence, so each iteration holds at most one row per edge and
    label. Each node also inherits the labels of a `jump` target, whose distance along the chain of smallest targets
    doubles with each iteration (pointer jumping).
    """
    with scratch_folder(edges.sparkSession, "labels") as scratch:
        links = materialize(
            edges.filter("source != target")
            .selectExpr("source AS node", "target")
            .distinct(),
            scratch,
        )
        seeds = seed_labels.groupBy("node").agg(F.collect_set("label").alias("labels"))
        state = materialize(
            seeds.join(
                links.groupBy("node").agg(F.min("target").alias("jump")), "node", "full"
            ),
            scratch,
        )
        while True:
            all_links = links.withColumn("jumps", F.lit(False)).union(
                state.select("node", "jump", F.lit(True)).dropna()
            )
            target_state = state.selectExpr("node AS target", "labels", "jump")
            joined = join_lookup(all_links, target_state, "target", spread_by=["node"])
            messages = joined.selectExpr(
                "node", "labels", "IF(jumps, jump, NULL) AS jump", "0 AS had"
            )
            combined = messages.union(
                state.selectExpr(
                    "node", "labels", "NULL", "zeroifnull(array_size(labels))"
                )
            )
            agg_exprs = (
                F.collect_set("label").alias("labels"),
                F.max("jump").alias("jump"),
                F.max("had").alias("had"),
            )
            next_state = (
                combined.withColumn("label", F.explode_outer("labels"))
                .groupBy("node")
                .agg(*agg_exprs)
            )
            if (
                (state := materialize(next_state, scratch))
                .filter("size(labels) > had")
                .isEmpty()
            ):
                return materialize(
                    state.filter("size(labels) > 0").select("node", "labels")
                )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that is linked to another, with its component's `smallest_node` and `node_count`.

    Uses randomised contraction (Boegeholz, Brand and Todor 2020): each node picks the lowest-hash node in its
    neighbourhood as its representative, nodes sharing a representative merge, and this repeats on the contracted graph
    until no edges remain. The choice is a plain aggregate, so a high-degree node's neighbours are never collected.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch:
        remaining = materialize(_to_undirected_edges(edges), scratch)
        mappings = [_choose_representatives(remaining, step=0)]
        while not (
            remaining := materialize(_contract_edges(remaining, mappings[-1]), scratch)
        ).isEmpty():
            mappings.append(_choose_representatives(remaining, step=len(mappings)))

        labels = mappings.pop()
        for earlier_mapping in reversed(mappings):
            later_mapping = labels.select(
                F.col("node").alias("name"), F.col("name").alias("final_name")
            )
            composed = join_lookup(earlier_mapping, later_mapping, "name", "left")
            labels = composed.select(
                "node", F.coalesce("final_name", "name").alias("name")
            )
        labels = materialize(labels, scratch)
        components = labels.groupBy("name").agg(
            F.min("node").alias("smallest_node"), F.count("*").alias("node_count")
        )
        return materialize(join_lookup(labels, components, "name").drop("name"))


def find_terminal_nodes(pointers: DataFrame, folder: str | None = None) -> DataFrame:
    """Resolve each distinct source in `pointers` to its terminal node, returning (node, end).

    The terminal node has a null target or no row, or is the smallest node of a cycle. Uses pointer jumping: each
    iteration doubles the distance to `ahead` and tracks the `lowest` node visited. Once no `end` changes, every chain
    has terminated or traversed its cycle. Each iteration is materialized to `folder`.
    """
    successor = F.coalesce("target", "source").alias("ahead")
    terminal = F.coalesce("next_lowest", "ahead")
    initial_state = pointers.select(
        F.col("source").alias("node"), successor, F.col("source").alias("lowest")
    )
    state = materialize(initial_state.withColumn("end", F.col("node")), folder)
    for iteration in count(1):
        successor_state = state.select("node", "ahead", "lowest").toDF(
            "ahead", "next_ahead", "next_lowest"
        )
        next_state = join_lookup(
            state, successor_state, "ahead", "left", spread_by=["node"]
        ).select(
            "node",
            F.coalesce("next_ahead", "ahead").alias("ahead"),
            F.least("lowest", terminal).alias("lowest"),
            terminal.alias("end"),
            (terminal != F.col("end")).alias("moved"),
        )
        state = materialize(next_state, folder)
        if iteration > 1 and state.filter("moved").isEmpty():
            return state.select("node", "end")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction, dropping self-loops and edges with a null endpoint."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.filter("source != target").select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    On odd steps a node of degree 1 always picks its neighbour, which collapses a star of any size in one
    step. Doing this on every step would make the nodes of an isolated pair swap representatives indefinitely.
    """
    by_node = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    ).groupBy("node")
    candidates = by_node.agg(
        F.min_by("other", F.xxhash64(F.lit(step), "other")).alias("other"),
        F.count("*").alias("degree"),
    )
    use_neighbour = F.xxhash64(F.lit(step), "other") < F.xxhash64(F.lit(step), "node")
    if step % 2:
        use_neighbour |= F.col("degree") == 1
    return candidates.select(
        "node",
        F.when(use_neighbour, F.col("other")).otherwise(F.col("node")).alias("name"),
    )


def _contract_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("source", "target"):
        joined = join_lookup(
            contracted,
            names.withColumnRenamed("node", endpoint),
            endpoint,
            keys_from=edges,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("name", endpoint)
    return _to_undirected_edges(contracted)
