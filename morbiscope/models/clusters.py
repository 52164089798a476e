"""Multimorbidity clustering: k-means over each person's binary category vector.

MLlib's k-means uses a random initialisation that depends on partitioning, and can produce empty clusters. This version
initialises from the four groups defined by the two most frequent categories and never increases the squared error, so
it is deterministic and never worse than that baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morbiscope.functions.literals import literal_array, map_lookup
from morbiscope.operators.hits import collect_category_ids
from morbiscope.sources.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class _ClusterStats:
    """Person counts per cluster (`sizes`) and per cluster and category (`cases`)."""

    sizes: np.ndarray
    cases: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.cases / np.maximum(self.sizes, 1)[:, None]

    def distances(self) -> Column:
        """Return the squared distance from the `slots` column to each centroid, or null for an empty cluster.

        For a binary vector this is the squared norm of centroid m plus 1 - 2 * m[i] for each non-zero index i.
        """
        centroids = [
            (
                {"origin": float(mean @ mean), "gains": (1 - 2 * mean).tolist()}
                if size
                else None
            )
            for size, mean in zip(self.sizes, self.means, strict=True)
        ]
        return F.transform(
            literal_array(centroids, "struct<origin: double, gains: array<double>>"),
            lambda centroid: F.aggregate(
                "slots",
                centroid["origin"],
                lambda acc, slot: acc + centroid["gains"][slot],
            ),
        )


def morbidity_clusters(
    categories: DataFrame, category_ids: Sequence[int], k: int = 6
) -> DataFrame:
    """Assign persons with two or more categories a `cluster_id` below `k` and a `squared_distance` to its centroid."""
    slots = {category: slot for slot, category in enumerate(category_ids)}
    slots_col = F.transform(
        "category_ids", lambda category: map_lookup(category, slots, "int")
    ).alias("slots")
    persons = materialize(
        collect_category_ids(categories)
        .filter(F.size("category_ids") >= 2)
        .select("person_id", slots_col)
    )
    with scratch_folder(categories.sparkSession, "clusters") as scratch:
        patterns = materialize(persons.groupBy("slots").count(), scratch)
        assignment, clusters = _fit_kmeans(patterns, len(category_ids), k)
    squared_distance = F.greatest(clusters.distances()[F.col("cluster_id")], F.lit(0.0))
    assigned = persons.withColumn("cluster_id", assignment)
    return assigned.select(
        "person_id", "cluster_id", squared_distance.alias("squared_distance")
    )


def _fit_kmeans(
    patterns: DataFrame, category_count: int, k: int
) -> tuple[Column, _ClusterStats]:
    """Fit k-means and return the cluster assignment expression over `slots` and the resulting cluster statistics."""
    top_slots = np.argsort(
        -_summarise_clusters(patterns, F.lit(0), category_count, k).cases[0],
        kind="stable",
    )
    assignment = F.lit(0)
    for slot in top_slots[: min(2, k.bit_length() - 1)]:
        assignment = 2 * assignment + F.array_contains("slots", int(slot)).cast("int")

    # Every reassignment reduces the error, so a state repeats only at convergence.
    clusters = _summarise_clusters(patterns, assignment, category_count, k)
    seen = set()
    while (state := clusters.sizes.tobytes() + clusters.cases.tobytes()) not in seen:
        seen.add(state)
        assignment = _update_assignment(assignment, clusters)
        clusters = _summarise_clusters(patterns, assignment, category_count, k)
    return assignment, clusters


def _update_assignment(assignment: Column, clusters: _ClusterStats) -> Column:
    """Fill an empty cluster by splitting where the squared error is largest, or reassign to the nearest centroid."""
    squared_errors = clusters.cases * (1 - clusters.means)
    if not clusters.sizes.all() and squared_errors.any():
        split_cluster, slot = np.unravel_index(
            squared_errors.argmax(), squared_errors.shape
        )
        new_ids = [
            int(clusters.sizes.argmin()) if cluster == split_cluster else cluster
            for cluster in range(len(squared_errors))
        ]
        targets = F.when(
            F.array_contains("slots", int(slot)), literal_array(new_ids, "int")
        )
        return targets.otherwise(literal_array(range(len(squared_errors)), "int"))[
            assignment
        ]
    distances = clusters.distances()
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _summarise_clusters(
    patterns: DataFrame, assignment: Column, category_count: int, k: int
) -> _ClusterStats:
    """Count persons per cluster and category in one aggregation; a sentinel slot on every row gives cluster sizes."""
    counts = (
        patterns.withColumn("cluster", assignment)
        .withColumn("slot", F.explode(F.array_append("slots", category_count)))
        .groupBy("cluster", "slot")
        .agg(F.sum("count"))
    )
    totals = np.zeros((k, category_count + 1), dtype=np.int64)
    for cluster, slot, person_count in counts.collect():
        totals[cluster, slot] = person_count
    return _ClusterStats(
        sizes=totals[:, category_count], cases=totals[:, :category_count]
    )
